"""Column expressions shared by the operators."""

from feewatch.functions.dates import (VERSION_CUTOVER, calculation_version, month_start,
                                      tariff_version, version_label, week_start)
from feewatch.functions.fees import (SEMANTICS, zero_money, calculate_fee, calculate_fee_of,
                                     check_semantics, is_posted, money)

__all__ = [
    "VERSION_CUTOVER", "calculation_version", "month_start", "tariff_version", "version_label",
    "week_start", "SEMANTICS", "zero_money", "calculate_fee", "calculate_fee_of",
    "check_semantics", "is_posted", "money",
]
