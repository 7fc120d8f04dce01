"""A stored table streams whole, as one file or as a folder of part files."""

import pytest

from feewatch.streaming.control import table_stream
from tests.builders import operation, ops_df


def _count(spark, path, name):
    query = (table_stream(spark, path).writeStream.format("memory").queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.table(name).count()


def test_folder_of_parts_and_single_file(spark, tmp_path):
    ops = ops_df(spark, [operation(f"OP_{i}", "2025-01-01") for i in range(40)])
    ops.repartition(3).write.parquet(str(tmp_path / "operations.parquet"))
    assert _count(spark, str(tmp_path / "operations.parquet"), "parts") == 40
    ops.coalesce(1).write.parquet(str(tmp_path / "one"))
    single = next((tmp_path / "one").glob("part-*.parquet"))
    assert _count(spark, str(single), "single") == 40


def test_nothing_to_stream_is_an_error(spark, tmp_path):
    (tmp_path / "empty.parquet").mkdir()
    for name in ("empty.parquet", "absent.parquet"):
        with pytest.raises(FileNotFoundError):
            table_stream(spark, str(tmp_path / name))
