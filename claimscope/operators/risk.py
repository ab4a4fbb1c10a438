"""Inspection risk model: learn from claim patterns which operators inspectors find over capacity.

Features are per-operator summaries of the operator-month usage (months
claimed, months in breach, share and size of breaches, volatility, double
claims). The label is whether any inspection of the operator found capacity
exceeded. A logistic regression from Spark ML is trained on inspected operators
and scores every operator, so the next inspections can start at the top of the
ranking. Training and scoring are distributed; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.operators import audit
from claimscope.operators.dimensional import assign_keys

FEATURES = ("months_claimed", "months_in_breach", "breach_share", "mean_ratio", "max_ratio",
            "ratio_stddev", "double_claims", "log_mean_children")


def operator_features(claims: DataFrame, facilities: DataFrame, operators: DataFrame) -> DataFrame:
    """One row per operator with claims and a readable capacity: usage-pattern features."""
    usage = audit.claim_usage(claims, facilities, operators).where(
        F.col("licensed_capacity") > 0)
    ratio = F.try_divide(F.col("children_claimed"), F.col("licensed_capacity"))
    per_op = usage.groupBy("operator_id", "operator_name").agg(
        F.count("*").alias("months_claimed"),
        F.count_if(F.col("children_claimed") > F.col("licensed_capacity")).alias("months_in_breach"),
        F.avg(ratio).alias("mean_ratio"),
        F.max(ratio).alias("max_ratio"),
        F.stddev_pop(ratio).alias("ratio_stddev"),
        F.avg("children_claimed").alias("mean_children"))
    doubles = (claims.groupBy("facility_id", "claim_month").count().where("count > 1")
               .join(facilities.select("facility_id", "operator_id"), "facility_id")
               .groupBy("operator_id").agg(F.count("*").alias("double_claims")))
    return (per_op.join(doubles, "operator_id", "left")
            .select("operator_id", "operator_name", "months_claimed", "months_in_breach",
                    F.try_divide("months_in_breach", "months_claimed").alias("breach_share"),
                    "mean_ratio", "max_ratio",
                    F.coalesce("ratio_stddev", F.lit(0.0)).alias("ratio_stddev"),
                    F.coalesce("double_claims", F.lit(0)).alias("double_claims"),
                    F.log1p(F.greatest(F.col("mean_children"), F.lit(0.0)))
                     .alias("log_mean_children"))
            .fillna(0.0, ["mean_ratio", "max_ratio"]))


def inspection_labels(inspections: DataFrame) -> DataFrame:
    """Per inspected operator: 1.0 when any inspection found capacity exceeded, else 0.0."""
    return inspections.groupBy("operator_id").agg(
        F.max(F.coalesce(audit.is_capacity_finding(F.col("finding_summary")), F.lit(False))
              .cast("double")).alias("label"))


def risk_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Feature assembly, scaling and a regularised logistic regression."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=50),
    ])


def train(features: DataFrame, labels: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Fit the model on inspected operators."""
    return risk_pipeline(reg_param).fit(features.join(labels, "operator_id"))


def area_under_roc(model: PipelineModel, features: DataFrame, labels: DataFrame) -> float:
    """Held-out quality of a model: area under the ROC curve on labelled operators."""
    scored = model.transform(features.join(labels, "operator_id"))
    return BinaryClassificationEvaluator(labelCol="label").evaluate(scored)


def rank_operators(model: PipelineModel, features: DataFrame, labels: DataFrame) -> DataFrame:
    """Every operator with features, scored and ranked by risk (1 = inspect first)."""
    scored = (model.transform(features)
              .withColumn("risk_score", vector_to_array("probability")[1])
              .join(labels, "operator_id", "left")
              .select("operator_id", "operator_name", "months_claimed", "months_in_breach",
                      F.round("breach_share", 4).alias("breach_share"),
                      F.col("label").isNotNull().alias("inspected"),
                      (F.col("label") == 1.0).alias("capacity_finding"),
                      F.round("risk_score", 6).alias("risk_score"),
                      (-F.round("risk_score", 6)).alias("_order")))
    return (assign_keys(scored, ["_order", "operator_id"], "risk_rank")
            .drop("_order").orderBy("risk_rank"))
