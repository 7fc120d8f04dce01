"""Files and streaming restarts on made-up rows."""

import os
import tempfile
from decimal import Decimal

import pytest
from feewatch.streaming import control as streaming
from tests.builders import charge, charges_df, operation, ops_df, rule, rules_df


def scratch() -> str:
    return tempfile.mkdtemp(prefix="feewatch-io-")


def test_stream_restart_neither_loses_nor_repeats(spark):
    rules = rules_df(spark, [rule("TR_1", "2024-01-01", "2025-12-31", rate="0.01")])
    charges = charges_df(spark, [charge("OP_1", "10.00")])
    source, out = scratch(), scratch()
    ops_df(spark, [operation("OP_1", "2024-01-01"), operation("OP_2", "2024-01-08")]) \
        .coalesce(1).write.parquet(source + "/part1")
    for name in os.listdir(source + "/part1"):
        if name.endswith(".parquet"):
            os.rename(f"{source}/part1/{name}", f"{source}/a.parquet")

    def run():
        stream = streaming.operations_stream(spark, source)
        streaming.start_control_sink(stream, rules, charges, out + "/table",
                                     out + "/ck").awaitTermination()
        streaming.start_weekly_loss(streaming.operations_stream(spark, source), rules, charges,
                                    out + "/weekly", out + "/ck_weekly").awaitTermination()

    run()
    run()  # a restart with nothing new adds nothing
    ops_df(spark, [operation("OP_3", "2023-12-31")]).coalesce(1).write.parquet(source + "/part2")
    for name in os.listdir(source + "/part2"):
        if name.endswith(".parquet"):
            os.rename(f"{source}/part2/{name}", f"{source}/b.parquet")
    run()
    got = sorted(r.operation_id for r in spark.read.parquet(out + "/table").collect())
    assert got == ["OP_1", "OP_2", "OP_3"]
    loss = {r.operation_id: r.potential_loss for r in spark.read.parquet(out + "/table").collect()}
    assert loss["OP_2"] == Decimal("10.00")
    weeks = {r.week_start.isoformat(): (r.operations, r.potential_loss) for r in
             streaming.weekly_loss(streaming.current_totals(spark, out + "/weekly")).collect()}
    # OP_3 arrives last but belongs to the earliest week, and still counts
    assert weeks == {"2023-12-25": (1, Decimal("0.00")), "2024-01-01": (1, Decimal("0.00")),
                     "2024-01-08": (1, Decimal("10.00"))}
