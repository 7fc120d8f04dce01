"""Remove lines that many documents share, with a store of line counts that grows by batches.

The store keeps *runs* of line hashes with the number of documents that hold them.  The runs of a level
are one table, bucketed and sorted by hash.  A hash is settled once a run counts it in enough documents, since later batches
can only add to it.  Each new batch is merge-anti-joined with the settled hashes of all levels and adds
the rest as a small run of its own.  When a level holds ``fanout`` runs they are compacted into one
run of the next level, so a batch meets few runs and every count is rewritten only once per level.
All levels share their buckets, so neither step shuffles them again.  A line may become frequent only
with the last batch, so documents lose lines after all batches are counted.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feewatch.llm.components import stored
from feewatch.session import fresh_dir

SHARES = 1000
HEAVY = 10_000  # documents of a batch that make a settled line worth counting on
MOST_BUCKETS = 100_000  # Spark's own limit for a table
BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """A line without blanks at both ends and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def _hash(key: Column) -> Column:
    return F.unhex(F.md5(key.cast("binary")))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keys(text: Column, least_chars: int) -> Column:
    """Hashes of the different line keys of a text that are long enough to count."""
    keys = F.filter(F.transform(_lines(text), line_key), lambda k: F.length(k) >= least_chars)
    return F.array_distinct(F.transform(keys, _hash))


class LineRuns:
    """Levelled sorted runs of line hashes with document counts, in the cluster's shared folder.

    ``least_docs`` documents make a line frequent.  The levels are tables of the session's catalog until
    ``close`` takes them out of it.
    """

    def __init__(self, spark: SparkSession, least_docs: int = 10, least_chars: int = 1, fanout: int = 4):
        self.spark, self.least_docs, self.least_chars, self.fanout = spark, least_docs, least_chars, fanout
        self.buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MOST_BUCKETS)
        self.levels: list[dict] = []  # the table of each level and how many runs it holds

    def _append(self, counts: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append({"runs": 0})
        here = self.levels[level]
        if not here["runs"]:
            here["table"] = f"line_runs_{uuid.uuid4().hex}"
            here["path"] = fresh_dir(self.spark, "line_runs", f"level{level}")
        (counts.write.format("parquet").mode("append").option("path", here["path"])
         .bucketBy(self.buckets, "key").sortBy("key").saveAsTable(here["table"]))
        here["runs"] += 1

    def _merged(self, level: int) -> DataFrame:
        return (self.spark.table(self.levels[level]["table"])
                .groupBy("key").agg(F.sum("docs").alias("docs")))

    def _compact(self, level: int) -> None:
        self._append(self._merged(level), level + 1)
        self._forget(level)

    def _forget(self, level: int) -> None:
        self.spark.sql(f"DROP TABLE {self.levels[level]['table']}")  # external, so its files stay
        self.levels[level] = {"runs": 0}

    def unsettled(self, docs: DataFrame) -> DataFrame:
        """``key, docs``: the lines of a batch, each counted once per row, that still need counting.

        Settled lines in ``HEAVY`` or more rows of the batch stay too, so that the counts tell which
        lines are very common.
        """
        counts = (docs.select(F.explode(_keys(F.col("text"), self.least_chars)).alias("key"))
                  .groupBy("key").agg(F.count(F.lit(1)).alias("docs")))
        for level in self.levels:
            if level["runs"]:
                settled = (self.spark.table(level["table"]).where(F.col("docs") >= self.least_docs)
                           .select(F.col("key").alias("settled")).hint("merge"))
                counts = counts.join(settled, (F.col("key") == F.col("settled"))
                                     & (F.col("docs") < HEAVY), "left_anti")
        return counts

    def add(self, docs: DataFrame) -> None:
        """Append what is not settled of a batch as a new run, and compact the levels that are full."""
        self._append(self.unsettled(docs), 0)
        level = 0
        while self.levels[level]["runs"] >= self.fanout:
            self._compact(level)
            level += 1

    def frequent(self) -> DataFrame:
        """``key, docs`` of the frequent lines of all batches, of which there must be one.

        Compacts all runs into the last level.  The counts may lack up to ``HEAVY`` documents for each
        batch after a line was settled.
        """
        last = len(self.levels) - 1
        for level in range(last):
            if self.levels[level]["runs"]:
                self._compact(level)
        return self._merged(last).where(F.col("docs") >= self.least_docs)

    def close(self) -> None:
        """Take the runs out of the catalog."""
        for level in range(len(self.levels)):
            if self.levels[level]["runs"]:
                self._forget(level)

    def drop_frequent(self, docs: DataFrame) -> DataFrame:
        """``docs`` without its frequent lines, plus ``n_lines`` and ``n_dropped``.

        Only hashes of lines meet the runs.  A key with more than a thousandth of all matches is cut
        into slices by document, so no task gets much more than that share.  There are fewer than
        ``SHARES`` such keys, which bounds their broadcast.  A row left without lines keeps the
        empty text.
        """
        frequent = stored(self.frequent(), "frequent_lines")
        share = max(1, (frequent.agg(F.sum("docs")).first()[0] or 0) // SHARES)
        frequent = frequent.select("key", F.ceil(F.col("docs") / share).alias("slices"))
        hot = F.broadcast(frequent.where("slices > 1"))
        slices = frequent.select("key", F.explode(F.sequence(F.lit(1).cast("long"), "slices"))
                                 .alias("slice"))
        numbered = docs.select(F.xxhash64("doc_id", "text").alias("_row"), "text",
                               F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
                               .alias("_doc"))
        found = (numbered.select("_row", F.explode(_keys(F.col("text"), self.least_chars))
                                 .alias("key"))
                 .join(hot, "key", "left")
                 .withColumn("slice", F.pmod("_row", F.coalesce("slices", F.lit(1))) + 1)
                 .join(slices, ["key", "slice"])
                 .groupBy("_row").agg(F.collect_set("key").alias("_frequent")))
        lines = _lines(F.col("text"))
        kept = F.when(F.col("_frequent").isNull(), lines).otherwise(F.filter(
            lines, lambda x: ~F.array_contains("_frequent", _hash(line_key(x)))))
        new = {"text": F.array_join("_kept", "\n"), "n_lines": F.size(lines).cast("long"),
               "n_dropped": (F.size(lines) - F.size("_kept")).cast("long")}
        others = [F.col("_doc")[c].alias(c) for c in docs.columns if c not in new]
        return (numbered.join(found, "_row", "left").withColumn("_kept", kept)
                .select(*others, *[column.alias(c) for c, column in new.items()]))


def drop_shared_lines(docs: DataFrame, batches: list[DataFrame] | None = None,
                      least_docs: int = 10, least_chars: int = 1) -> DataFrame:
    """Drop every line whose key at least ``least_docs`` documents hold, from all of them.

    ``batches`` split ``docs`` for counting (by default it is one batch).  All other columns stay, but
    for ``n_lines`` and ``n_dropped``, which are added or replaced.  Repeated rows count as documents
    of their own; a null text is one empty line.
    """
    runs = LineRuns(docs.sparkSession, least_docs, least_chars)
    for batch in batches or [docs]:
        runs.add(batch)
    cleaned = runs.drop_frequent(docs)
    runs.close()
    return cleaned
