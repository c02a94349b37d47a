"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.sources.warehouse import scratch_root


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Re-hang neighbours onto the smallest node around them.

    ``larger``: each node hands its larger neighbours to the smallest node of
    its neighbourhood. Otherwise each node hands itself and its smaller
    neighbours to the smallest of them. The smallest node comes from an
    aggregate with partial results and returns by a join whose hot keys
    adaptive execution splits, so no neighbourhood is gathered.
    """
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    hung = edges.join(least, "a")
    if larger:
        out = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = hung.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                            F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        out = out.select("e.a", "e.b")
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected ``edges`` (a, b), root being the smallest reachable.

    Alternates the two star operations until the edges stay the same, which
    takes about as many rounds as the logarithm of the longest path. Each round is
    checkpointed to the shared folder. Edges with a NULL end and loops are ignored.
    """
    scratch_root(edges.sparkSession)  # fails early where no shared folder is named
    edges = (
        edges.where("a is not null and b is not null and a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct().checkpoint()
    )

    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before, now = None, state(edges)
    while now != before:
        edges = _stars(_stars(edges, larger=True), larger=False).checkpoint()
        before, now = now, state(edges)
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select("b", "b").distinct())
