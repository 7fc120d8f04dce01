"""Date helpers: version labels by cut-over date and calendar buckets."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tariff and billing engine cut-over: the 2025 schedule and engine_v2 start on this day.
VERSION_CUTOVER = _dt.date(2025, 1, 1)


def version_label(date: Column, cutover: _dt.date, before: str, after: str) -> Column:
    """``before`` for dates strictly before the cut-over, else ``after`` (null dates too)."""
    return F.when(date < F.lit(cutover), F.lit(before)).otherwise(F.lit(after))


def tariff_version(date: Column, cutover: _dt.date = VERSION_CUTOVER) -> Column:
    return version_label(date, cutover, "v2024", "v2025")


def calculation_version(date: Column, cutover: _dt.date = VERSION_CUTOVER) -> Column:
    return version_label(date, cutover, "engine_v1", "engine_v2")


def month_start(date: Column) -> Column:
    """First day of the date's month, as DATE; null stays null."""
    return F.trunc(date, "month")


def week_start(date: Column) -> Column:
    """The Monday starting the date's calendar week, as DATE; null stays null."""
    return F.to_date(F.date_trunc("week", date))
