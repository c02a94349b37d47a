"""The command line runs a report over a folder of tables."""

from __future__ import annotations

import subprocess
import sys

from martlake.__main__ import main
from martlake.sources.warehouse import Warehouse


def test_report_command_writes_parquet(spark, sf001, tmp_path):
    out = tmp_path / "trend"
    assert main(["report", "monthly_orders_trend", "--tables", sf001, "--out", str(out)]) == 0
    rows = spark.read.parquet(str(out)).collect()
    assert rows and set(rows[0].asDict()) == {"month", "total_orders"}


def test_daily_command_loads_both_databases_over_jdbc(spark, data_dir, tmp_path):
    import uuid

    from martlake.entities import FIRST_DATABASE, SECOND_DATABASE
    from martlake.sources.tables import read_table

    root = f"{data_dir}/sf0.001"
    driver = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    urls = []
    for database in (FIRST_DATABASE, SECOND_DATABASE):
        url = f"jdbc:derby:memory:ops{uuid.uuid4().hex[:8]};create=true"
        for e in database:
            read_table(spark, root, e.source).write.jdbc(url, e.name, properties={"driver": driver})
        urls.append(url)
    assert main(["daily", "--jdbc", *urls, "--jdbc-property", f"driver={driver}",
                 "--jdbc-split", "order_items=shipping_limit_date:4",
                 "--warehouse", str(tmp_path / "wh"), "--ds", "2025-08-23",
                 "--namespace", f"cli_{uuid.uuid4().hex[:6]}"]) == 0
    assert spark.table("v_revenue_by_category").count() > 0


def test_a_second_process_merges_into_the_first_ones_landing(spark, data_dir, tmp_path):
    root = str(tmp_path / "wh")
    tables = f"{data_dir}/sf0.001"

    def daily(ds: str, *more: str) -> subprocess.CompletedProcess:
        return subprocess.run(
            [sys.executable, "-m", "martlake", "daily", "--tables", tables, "--warehouse", root, "--ds", ds,
             "--namespace", "twice", *more], capture_output=True, text=True, timeout=600)

    first = daily("2025-08-23")
    assert first.returncode == 0, first.stderr[-2000:]
    wh = Warehouse(spark, root, "twice")
    orders = wh.landing("shop_orders").count()
    assert orders == spark.read.parquet(f"{tables}/shop_orders.parquet").count()
    # the lead tables have no such column and load in full
    second = daily("2025-08-23", "--window-column", "updated_at_timestamp")
    assert "leads_closed" in second.stdout and "shop_orders" in second.stdout
    assert second.returncode == int("|true " in second.stdout.replace("true|", "true "))
    later = Warehouse(spark, root, "twice")
    spark.sql("DROP DATABASE twice_landing CASCADE")  # only the catalog entries; the tables are external
    assert later.landing("shop_orders").count() >= orders
    assert main(["report", "v_monthly_orders_trend", "--warehouse", root, "--namespace", "twice",
                 "--out", str(tmp_path / "trend")]) == 0
    assert spark.read.parquet(str(tmp_path / "trend")).count() > 0


def test_catch_up_and_feeds_from_the_command_line(spark, data_dir, tmp_path):
    import uuid

    tables, root, name = f"{data_dir}/sf0.001", str(tmp_path / "wh"), f"cli_{uuid.uuid4().hex[:6]}"
    where = ["--warehouse", root, "--namespace", name]
    wh = Warehouse(spark, root, name)
    assert main(["catch-up", "--tables", tables, "--ds", "2025-08-22", "--until", "2025-08-23", *where]) in (0, 1)
    orders = wh.landing("shop_orders").count()
    assert 0 < orders < spark.read.parquet(f"{tables}/shop_orders.parquet").count()

    # a run with a new order, and one that repeats it
    runs = str(tmp_path / "runs")
    rows = wh.landing("shop_orders").limit(1).selectExpr("'new' as order_id", "* except (order_id)")
    for day, copies in (("2025-08-24", 1), ("2025-08-25", 2), ("2025-08-26", 1)):
        for _ in range(copies):
            rows.write.mode("append").parquet(f"{runs}/dt={day}")
    assert main(["catch-up", "--runs", runs, *where]) == 1
    assert wh.landing("shop_orders").count() == orders + 1
    assert [str(r["dt"]) for r in wh.failed_runs("shop_orders").collect()] == ["2025-08-25"]
    assert main(["catch-up", "--runs", runs, *where]) == 0

    page = tmp_path / "sellers.csv"
    page.write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01037,Sao Paulo,SP\n")
    for url in (["--url", page.as_uri()], []):  # the second time from the archive
        assert main(["feed", "sellers", "--ds", "2025-08-23", *url, *where]) == 0
        assert [r["seller_zip_code_prefix"] for r in wh.table(wh.feeds_db, "sellers").collect()] == ["01037"]
