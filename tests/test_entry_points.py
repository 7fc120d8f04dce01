"""The command line and the JDBC reader's checks, without a database."""

import os
import tempfile

import pytest

from feewatch import cli
from feewatch.sources.catalog import check_identifier, materialize_table
from feewatch.sources.jdbc import read_jdbc_table


@pytest.mark.parametrize("name", ["mart.expected_actual_operation_level", "raw_ops", "t1"])
def test_plain_identifiers_pass(name):
    assert check_identifier(name) == name


# made-up names, one of them shaped like an injected statement
@pytest.mark.parametrize("name", ["mart.t; DROP TABLE x", "a.b.c", "1abc", "t-1", "", "a b"])
def test_jdbc_refuses_other_table_names_before_connecting(spark, name):
    with pytest.raises(ValueError):
        read_jdbc_table(spark, "jdbc:postgresql://localhost:1/none", "user", table=name,
                        password="unused")


def test_cli_requires_input_for_csv():
    with pytest.raises(SystemExit):
        cli.main(["report", "--source", "csv", "--output", tempfile.mkdtemp(prefix="out-")])


def test_sizing_settings_scale_with_input():
    from feewatch.session import sizing_settings
    small = sizing_settings(10 * 1024 * 1024)
    large = sizing_settings(100 * 1024 ** 4)
    assert small["spark.sql.shuffle.partitions"] == "8"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 ** 2)
