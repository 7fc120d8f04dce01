"""Agreed vocabularies of the categorical columns, as exact strings.

Nothing in the raw tables enforces them; the quality checks compare values against these lists.
"""

from __future__ import annotations

# Product types the bank prices.
PRODUCT_TYPES = ["card_payments", "domestic_transfers", "cash_withdrawals", "account_service",
                 "merchant_acquiring"]

# Operation types.
OPERATION_TYPES = ["merchant_purchase", "p2p_transfer", "internal_transfer", "external_transfer",
                   "atm_cash_withdrawal", "monthly_package_fee", "merchant_settlement"]

# Channels an operation can come through.
CHANNELS = ["mobile", "web", "branch", "atm", "pos"]

# Client segments.
CLIENT_SEGMENTS = ["mass", "affluent", "sme", "corporate"]

# Operation statuses; only "posted" operations owe a fee.
OPERATION_STATUSES = ["posted", "reversed", "pending", "failed"]

# Fee formulas a tariff rule can use.
FEE_TYPES = ["fixed", "free", "rate_min_max"]

# Billing outcomes of a charge.
CHARGE_STATUSES = ["charged", "not_charged"]

# (table, column) -> vocabulary, for the columns the control matches or filters on.
CHECKED_COLUMNS = {
    ("operations", "product_type"): PRODUCT_TYPES,
    ("operations", "operation_type"): OPERATION_TYPES,
    ("operations", "channel"): CHANNELS,
    ("operations", "client_segment"): CLIENT_SEGMENTS,
    ("operations", "operation_status"): OPERATION_STATUSES,
    ("tariff_rules", "product_type"): PRODUCT_TYPES,
    ("tariff_rules", "operation_type"): OPERATION_TYPES,
    ("tariff_rules", "channel"): CHANNELS,
    ("tariff_rules", "client_segment"): CLIENT_SEGMENTS,
    ("tariff_rules", "fee_type"): FEE_TYPES,
    ("actual_charges", "charge_status"): CHARGE_STATUSES,
}
