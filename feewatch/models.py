"""Learning from reviewed cases which operations are likely real fee issues.

Reviewers' outcomes (``real_issue``) label the operations they looked at.  Features come from the
operation-level control (the size and direction of the fee difference, the control status) and
from the customer (segment agreement, risk profile).  A logistic regression from Spark ML is fit on
the reviewed operations and scores every operation; fitting and scoring are distributed, and the
only thing collected is the model's coefficient vector.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feewatch.operators.reviews import latest_reviews
from feewatch.operators.skew import join_on_hot_keys
from feewatch.sources.tables import stored

CATEGORICAL = ["control_status", "product_type", "channel", "risk_profile"]
NUMERIC = ["log_abs_diff", "log_loss", "log_overcharge", "log_relative_diff", "is_deviation",
           "segment_differs", "zero_billed", "rows"]


def operation_features(expected_actual: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per operation id with the model's raw features.

    An id's several control rows (repeats, re-bills) are combined with partial aggregation; the
    customer side is joined by id with hot customers broadcast, so no group lands in one task.
    """
    per_op = expected_actual.groupBy("operation_id").agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.max_by(F.struct("customer_id", "client_segment", "product_type", "channel",
                          "control_status", "abs_fee_diff", "potential_loss",
                          "overcharge_amount", "relative_diff", "is_deviation", "actual_fee"),
                 F.struct(F.coalesce(F.col("operation_status") == "posted", F.lit(False)),
                          "priority_amount", "actual_fee")).alias("_op"))
    flat = per_op.select("operation_id", "rows", "_op.*")
    profile = customers.select("customer_id",
                               F.col("client_segment").alias("_customer_segment"),
                               "risk_profile")
    joined = join_on_hot_keys(flat, profile, "customer_id", "left")
    return joined.select(
        "operation_id",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        _log1p("abs_fee_diff").alias("log_abs_diff"),
        _log1p("potential_loss").alias("log_loss"),
        _log1p("overcharge_amount").alias("log_overcharge"),
        (F.signum("relative_diff") * F.log1p(F.abs("relative_diff"))).alias("log_relative_diff"),
        F.col("is_deviation").cast("double").alias("is_deviation"),
        (~F.col("client_segment").eqNullSafe(F.col("_customer_segment"))).cast("double")
        .alias("segment_differs"),
        (F.col("actual_fee") == 0).cast("double").alias("zero_billed"),
        "rows")


def _log1p(column: str) -> F.Column:
    return F.log1p(F.greatest(F.col(column).cast("double"), F.lit(0.0)))


def review_labels(incidents: DataFrame) -> DataFrame:
    """One label per operation: whether its latest review found a real issue; open ones have none."""
    return latest_reviews(incidents.where(F.col("real_issue").isNotNull())).select(
        "operation_id", F.col("real_issue").cast("double").alias("label"))


def risk_pipeline(reg_param: float = 0.01) -> Pipeline:
    indexed = [f"{c}_index" for c in CATEGORICAL]
    encoded = [f"{c}_vector" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + NUMERIC, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=50),
    ])


def fit_issue_model(features: DataFrame, labels: DataFrame, reg_param: float = 0.01
                    ) -> PipelineModel:
    """Fit the pipeline on the reviewed operations."""
    train = features.join(labels, "operation_id", "inner")
    return risk_pipeline(reg_param).fit(train)


def score_operations(model: PipelineModel, features: DataFrame,
                     threshold: float = 0.5) -> DataFrame:
    """Probability of a real issue for every operation, and the flag at ``threshold``."""
    scored = model.transform(features)
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select("operation_id", probability.alias("issue_probability"),
                         (probability >= threshold).alias("likely_issue"))


def issue_risk_scores(expected_actual: DataFrame, customers: DataFrame,
                      incidents: DataFrame) -> DataFrame:
    """Fit on reviewed operations and score every operation."""
    features = stored(operation_features(expected_actual, customers), "issue_features")
    model = fit_issue_model(features, review_labels(incidents))
    return score_operations(model, features)


__all__ = ["CATEGORICAL", "NUMERIC", "operation_features", "review_labels", "risk_pipeline",
           "fit_issue_model", "score_operations", "issue_risk_scores"]
