"""Inspection planning: rank operators by the learned risk of a capacity finding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimscope.operators import risk
from claimscope.sources import Tables


def inspection_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on inspected operators' claim patterns and rank all operators by risk."""
    t = Tables(spark, tables_dir)
    features = risk.operator_features(t.subsidy_claims, t.facilities, t.operators).cache()
    labels = risk.inspection_labels(t.inspections)
    model = risk.train(features, labels)
    return risk.rank_operators(model, features, labels)
