"""Named queries over a folder of control tables.

Each function takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` (Parquet files
named after the tables) and returns a lazy DataFrame.  Jobs that must store data (reports, catalog
tables, stream sinks) write under a fresh folder of the session's shared checkpoint folder and
return what they stored, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feewatch import ledgers, models
from feewatch.operators import (analytics, causes, control, drivers, impact, quality, reviews,
                               schedule, summaries, tariffs)
from feewatch.plans import guarded, reports, running_summaries, stored_control
from feewatch.schemas import ACTUAL_CHARGES, OPERATIONS, RAW_TABLES
from feewatch.session import fresh_dir
from feewatch.sources import catalog, files
from feewatch.sources.tables import control_inputs, read_table, table_path
from feewatch.streaming import control as streaming
from feewatch.streaming import late_charges


log = logging.getLogger(__name__)


def control_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operation-level control table over the folder's operations, rules and charges."""
    ops, rules, charges = control_inputs(spark, data_dir)
    return control.build_expected_actual(ops, rules, charges)


# --- rule lookup --------------------------------------------------------------------------------

def attach_tariff_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    ops, rules = read_table(spark, data_dir, "operations"), read_table(spark, data_dir, "tariff_rules")
    return tariffs.attach_tariff_rules(ops, rules)


def operations_without_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    ops, rules = read_table(spark, data_dir, "operations"), read_table(spark, data_dir, "tariff_rules")
    return tariffs.operations_without_tariff(ops, rules)


def latest_rule_per_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    ops, rules = read_table(spark, data_dir, "operations"), read_table(spark, data_dir, "tariff_rules")
    return tariffs.latest_rule_per_operation(ops, rules)


def union_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    ops, rules = read_table(spark, data_dir, "operations"), read_table(spark, data_dir, "tariff_rules")
    return tariffs.union_unmatched(ops, rules)


def calculate_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    from feewatch.functions.fees import calculate_fee_of
    ops, rules = read_table(spark, data_dir, "operations"), read_table(spark, data_dir, "tariff_rules")
    attached = tariffs.attach_tariff_rules(ops, rules)
    fee = F.when(F.col("tariff_rule_id").isNotNull(), calculate_fee_of())
    return attached.select("operation_id", "tariff_rule_id", fee.alias("fee"))


def expected_fee(spark: SparkSession, data_dir: str) -> DataFrame:
    ops, rules = read_table(spark, data_dir, "operations"), read_table(spark, data_dir, "tariff_rules")
    priced = control.price_operations(ops, rules)
    return priced.select("operation_id", "operation_status", "tariff_rule_id", "expected_fee")


def rate_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    ops, rules = read_table(spark, data_dir, "operations"), read_table(spark, data_dir, "tariff_rules")
    return tariffs.rate_by_version(ops, rules)


def version_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    return tariffs.version_stamp(read_table(spark, data_dir, "operations"))


# --- control ------------------------------------------------------------------------------------

def expected_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    return control_table(spark, data_dir)


def coerce_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.coerce_inputs(read_table(spark, data_dir, "actual_charges"))


def attach_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    ops = read_table(spark, data_dir, "operations")
    charges = read_table(spark, data_dir, "actual_charges")
    joined = control.attach_charges(ops.select("operation_id", "operation_date", "amount",
                                               "operation_status"),
                                    charges, extra_charge_columns=("charge_status",))
    return joined.select("operation_id", "operation_date", "amount", "operation_status",
                         "actual_fee", "charge_status")


def fee_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return control_table(spark, data_dir).select(
        "operation_id", "expected_fee", "actual_fee", "fee_diff", "abs_fee_diff",
        "potential_loss", "overcharge_amount", "relative_diff")


def control_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return control_table(spark, data_dir).select(
        "operation_id", "control_status", "is_deviation", "priority_amount")


def deviations_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return control.deviations_only(control_table(spark, data_dir))


# --- summaries ----------------------------------------------------------------------------------

def deviation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.deviation_summary(control_table(spark, data_dir))


def fee_deviation_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.deviation_summary(control_table(spark, data_dir), ["product_type"])


def fee_deviation_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.deviation_summary(control_table(spark, data_dir), ["channel"])


def fee_deviation_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.deviation_summary(control_table(spark, data_dir), ["client_segment"])


def fee_deviation_by_product_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.deviation_summary(control_table(spark, data_dir),
                                       ["product_type", "channel"])


def fee_deviation_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.deviation_summary(control_table(spark, data_dir), ["region"])


def fee_deviation_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.deviation_summary(control_table(spark, data_dir), ["branch_id"])


def fee_deviation_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.deviation_summary(control_table(spark, data_dir), ["tariff_rule_id"])


def fee_deviation_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.fee_deviation_by_month(control_table(spark, data_dir))


def fee_deviation_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    # Summed first: the grouping sets then copy a few rows instead of every control row.
    summed = summaries.summed_rows(control_table(spark, data_dir), running_summaries.GROUPS)
    return summaries.grouping_sets_summary(summed, rows=F.sum("_rows"))


def fee_deviation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    summed = summaries.summed_rows(control_table(spark, data_dir), ["product_type", "channel"])
    return summaries.rollup_summary(summed, rows=F.sum("_rows"))


def summary_order(spark: SparkSession, data_dir: str) -> DataFrame:
    by_product = summaries.deviation_summary(control_table(spark, data_dir), ["product_type"])
    return summaries.summary_order(by_product, ["product_type"])


def priority_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.priority_order(control_table(spark, data_dir))


def top_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_cases(control_table(spark, data_dir), 100)


def top_cases_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_cases_per_group(control_table(spark, data_dir), "product_type", 10)


def top_loss_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_loss_customers(control_table(spark, data_dir), 100)


def monthly_loss_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.monthly_loss_trend(control_table(spark, data_dir))


def branch_loss_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.branch_loss_ranking(control_table(spark, data_dir))


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.daily_control_totals(control_table(spark, data_dir))


def control_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.control_status_counts(control_table(spark, data_dir))


# --- data quality -------------------------------------------------------------------------------

def _raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in RAW_TABLES}


def duplicate_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_operations(read_table(spark, data_dir, "operations"))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_charges(read_table(spark, data_dir, "actual_charges"))


def orphan_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_charges(read_table(spark, data_dir, "actual_charges"),
                                  read_table(spark, data_dir, "operations"))


def operations_without_charge(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.operations_without_charge(read_table(spark, data_dir, "operations"),
                                             read_table(spark, data_dir, "actual_charges"))


def customer_reference_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.customer_reference_gaps(read_table(spark, data_dir, "operations"),
                                           read_table(spark, data_dir, "customers"))


def segment_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.segment_mismatch(read_table(spark, data_dir, "operations"),
                                    read_table(spark, data_dir, "customers"))


def vocabulary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: read_table(spark, data_dir, name)
              for name in ("operations", "tariff_rules", "actual_charges")}
    return quality.vocabulary_violations(tables)


def invalid_product_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_product_channel(read_table(spark, data_dir, "operations"),
                                           read_table(spark, data_dir, "tariff_base_prices"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.constraint_violations(_raw_tables(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_summary(_raw_tables(spark, data_dir))


# --- adjustments and reviews --------------------------------------------------------------------

def incident_rate_by_issue_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.incident_rate_by_issue_type(read_table(spark, data_dir, "confirmed_incidents"))


def reopened_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.reopened_incidents(read_table(spark, data_dir, "confirmed_incidents"))


def adjustment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    adjustments = read_table(spark, data_dir, "manual_adjustments")
    return reviews.adjustment_reconciliation(
        adjustments, control.control_of_ids(adjustments, *control_inputs(spark, data_dir)))


def unadjusted_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.unadjusted_deviations(control_table(spark, data_dir),
                                         read_table(spark, data_dir, "manual_adjustments"))


def unapproved_waivers(spark: SparkSession, data_dir: str) -> DataFrame:
    waivers = reviews.open_waivers(read_table(spark, data_dir, "manual_adjustments"))
    return reviews.unapproved_waivers(
        waivers, control.control_of_ids(waivers, *control_inputs(spark, data_dir)))


def incident_loss_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    issues = reviews.real_issues(read_table(spark, data_dir, "confirmed_incidents"))
    return reviews.incident_loss_reconciliation(
        issues, control.control_of_ids(issues, *control_inputs(spark, data_dir)))


def review_yield_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    incidents = read_table(spark, data_dir, "confirmed_incidents")
    return reviews.review_yield_curve(
        incidents, control.control_of_ids(incidents, *control_inputs(spark, data_dir)))


def control_vs_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    incidents = read_table(spark, data_dir, "confirmed_incidents")
    return reviews.control_vs_incidents(
        incidents, control.control_of_ids(incidents, *control_inputs(spark, data_dir)))


# --- tariff schedule and rule health ------------------------------------------------------------

def expand_tariff_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.expand_tariff_schedule(read_table(spark, data_dir, "tariff_base_prices"),
                                           read_table(spark, data_dir, "tariff_multipliers"))


def tariff_schedule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.tariff_schedule_drift(read_table(spark, data_dir, "tariff_rules"),
                                          expand_tariff_schedule(spark, data_dir))


def tariff_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move a stored control from the published schedule to the stored rules; list what it reprices."""
    ops, rules, charges = control_inputs(spark, data_dir)
    store = fresh_dir(spark, "stores", "restated")
    stored_control.store_control(spark, store, ops, expand_tariff_schedule(spark, data_dir), charges)
    changes = stored_control.restate_tariff(spark, store, rules)
    return stored_control.repriced_operations(ops, changes).select(
        "operation_id", "operation_date", "old_rule_id", "new_rule_id", "old_expected_fee",
        "new_expected_fee", "fee_change")


def overlapping_tariff_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.overlapping_tariff_rules(read_table(spark, data_dir, "tariff_rules"))


def tariff_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.tariff_coverage_gaps(read_table(spark, data_dir, "tariff_rules"),
                                         read_table(spark, data_dir, "operations"))


def stamp_rule_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return tariffs.stamp_rule_mismatch(read_table(spark, data_dir, "operations"),
                                       read_table(spark, data_dir, "tariff_rules"))


def applied_rule_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    ops, rules, charges = control_inputs(spark, data_dir)
    return tariffs.applied_rule_mismatch(ops, rules, charges)


def tariff_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact.tariff_change_impact(read_table(spark, data_dir, "operations"),
                                       read_table(spark, data_dir, "tariff_rules"))


def segment_mismatch_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact.segment_mismatch_impact(read_table(spark, data_dir, "operations"),
                                          read_table(spark, data_dir, "customers"),
                                          read_table(spark, data_dir, "tariff_rules"))


# --- case numbering, sketches and scores --------------------------------------------------------

def sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sequential_ids(control_table(spark, data_dir))


def approx_distinct_deviating_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_deviating_customers(control_table(spark, data_dir))


def approx_fee_diff_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_fee_diff_quantiles(control_table(spark, data_dir))


def approx_loss_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_loss_heavy_hitters(control_table(spark, data_dir))


def deviation_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.anomaly_scores(control_table(spark, data_dir))


# --- files, catalog tables and reports ----------------------------------------------------------

def csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write operations as headed CSV to a fresh shared folder and read it back under its schema."""
    folder = fresh_dir(spark, "csv", "operations")
    files.write_csv(read_table(spark, data_dir, "operations"), folder)
    return files.read_csv_typed(spark, folder, OPERATIONS)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the operation-level control as ``mart.expected_actual_operation_level``."""
    return catalog.materialize_table(spark, control_table(spark, data_dir), "mart",
                                     reports.OPERATION_LEVEL)


def mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    ops, rules, charges = control_inputs(spark, data_dir)
    return reports.build_mart(spark, ops, rules, charges)


def control_report_from_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the operation-level table in the mart, then write the six reports from it."""
    materialize_table(spark, data_dir)
    return reports.report_from_mart(spark, fresh_dir(spark, "reports"))


# --- streaming ----------------------------------------------------------------------------------

def _stream_inputs(spark: SparkSession, data_dir: str):
    return (streaming.table_stream(spark, table_path(data_dir, "operations")),
            read_table(spark, data_dir, "tariff_rules"),
            read_table(spark, data_dir, "actual_charges"))


def streaming_expected_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming control until all present files are processed; return the sink."""
    folder = fresh_dir(spark, "streams", "expected_actual")
    query = streaming.start_control_sink(*_stream_inputs(spark, data_dir), folder + "/table",
                                         folder + "/checkpoint")
    query.awaitTermination()
    return streaming.read_control_sink(spark, folder + "/table")


def streaming_deviation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_dir(spark, "streams", "deviation_summary")
    streaming.start_product_summary(*_stream_inputs(spark, data_dir), folder + "/totals",
                                    folder + "/checkpoint").awaitTermination()
    return streaming.product_summary(streaming.current_totals(spark, folder + "/totals"))


def streaming_late_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the control while operations and charges both stream in; return the corrected table."""
    folder = fresh_dir(spark, "streams", "late_charges")
    ops = streaming.table_stream(spark, table_path(data_dir, "operations"))
    charges = streaming.table_stream(spark, table_path(data_dir, "actual_charges"), ACTUAL_CHARGES)
    late_charges.start_late_charges(ops, charges, read_table(spark, data_dir, "tariff_rules"),
                                    folder + "/table", folder + "/checkpoint").awaitTermination()
    return late_charges.corrected_control(spark, folder + "/table")


def streaming_weekly_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = fresh_dir(spark, "streams", "weekly_loss")
    streaming.start_weekly_loss(*_stream_inputs(spark, data_dir), folder + "/totals",
                                folder + "/checkpoint").awaitTermination()
    return streaming.weekly_loss(streaming.current_totals(spark, folder + "/totals"))


# --- ledgers ------------------------------------------------------------------------------------

def charge_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """One charge per operation: its tariff fee, times the factor that a case label gives."""
    ops, rules = read_table(spark, data_dir, "operations"), read_table(spark, data_dir, "tariff_rules")
    rated = ledgers.rate_operations(ledgers.one_row_per_operation(ops), rules)
    factors = read_table(spark, data_dir, "case_labels").select("operation_id", "fee_factor")
    return ledgers.charge_ledger(rated.join(factors, "operation_id", "left"),
                                 ledgers.billed_fee(F.col("fee_factor")))


def _operation_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledgers.operation_fees(control_table(spark, data_dir))


def adjustment_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manual adjustments that follow from the control and the case labels."""
    labels = ledgers.case_kinds(read_table(spark, data_dir, "case_labels"), "adjustment_lag")
    return ledgers.adjustment_ledger(_operation_fees(spark, data_dir), labels)


def incident_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review incidents that follow from the control and the case labels."""
    labels = ledgers.case_kinds(read_table(spark, data_dir, "case_labels"), "review_lag")
    return ledgers.incident_ledger(_operation_fees(spark, data_dir), labels)


# --- learned scores -----------------------------------------------------------------------------

def issue_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on reviewed cases and score every operation id."""
    return models.issue_risk_scores(control_table(spark, data_dir),
                                    read_table(spark, data_dir, "customers"),
                                    read_table(spark, data_dir, "confirmed_incidents"))


def review_lag_by_issue_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_lag_by_issue_type(read_table(spark, data_dir, "confirmed_incidents"),
                                            read_table(spark, data_dir, "operations"))


# --- causes and what remains lost ---------------------------------------------------------------

def loss_cause_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return causes.loss_cause_attribution(*control_inputs(spark, data_dir))


def loss_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.loss_drivers(control_table(spark, data_dir))


def net_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return causes.net_leakage(control_table(spark, data_dir),
                              read_table(spark, data_dir, "manual_adjustments"),
                              read_table(spark, data_dir, "confirmed_incidents"))


def rule_in_force_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return causes.rule_in_force_changes(read_table(spark, data_dir, "operations"),
                                        read_table(spark, data_dir, "tariff_rules"),
                                        read_table(spark, data_dir, "confirmed_incidents"))


def clean_control_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The control of rows that the fixed schema accepts; the others go to a quarantine."""
    return guarded.clean_control(spark, *control_inputs(spark, data_dir),
                                 fresh_dir(spark, "clean_control"))


# --- further billing-side checks ----------------------------------------------------------------

def income_fee_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.income_fee_mismatch(read_table(spark, data_dir, "actual_charges"))


def engine_version_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.engine_version_mismatch(read_table(spark, data_dir, "operations"),
                                           read_table(spark, data_dir, "actual_charges"))


def fee_deviation_by_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control measures per customer risk profile (unknown customers form the null group)."""
    return summaries.summary_by_lookup(control_table(spark, data_dir),
                                       read_table(spark, data_dir, "customers"),
                                       "customer_id", "risk_profile")


def top_overcharged_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_overcharged_customers(control_table(spark, data_dir), 100)
