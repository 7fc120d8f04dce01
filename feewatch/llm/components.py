"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewatch.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of every vertex to the least vertex around it."""
    ends = edges.select("a", "b")
    if large:
        ends = ends.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = ends.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = ends.join(least, "a")
    if large:
        out = linked.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = (linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
               .unionByName(least.select("a", F.col("m").alias("b"))))
    return out.where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex of ``edges(a, b)``; a component's name is its least vertex.

    Alternates large and small stars (Kiveris et al.), which needs about the logarithm of the
    longest path in rounds and never more edges than before.  Every round is stored in the shared
    folder; only a checksum comes back to decide whether anything changed.
    """
    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.crc32(F.concat_ws(
            ",", F.col("a").cast("string"), F.col("b").cast("string")).cast("binary")))).first())

    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "edges")
    before, now = None, mark(edges)
    while before != now and now[0]:
        edges = stored(_star(_star(edges, True), False), "edges")
        before, now = now, mark(edges)
    stars = edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("vertex"),
                                          F.col("b").alias("component")).distinct())
