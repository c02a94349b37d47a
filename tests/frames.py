"""Build small entity frames from dicts; missing columns are NULL."""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from martlake.entities import Entity


def ts(text: str | None) -> _dt.datetime | None:
    return None if text is None else _dt.datetime.fromisoformat(text)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def frame(spark, ent: Entity, rows: list[dict]):
    unknown = {k for r in rows for k in r} - set(ent.columns)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(c) for c in ent.columns) for r in rows], ent.schema)
