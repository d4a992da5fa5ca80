"""Reports for a retention campaign."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.operators.retention import (
    get_active_customers,
    compute_expected_losses,
    get_latest_scores,
    select_top_risk_customers,
)
from holdfast.plans.evaluation import rank_registered_models
from holdfast.runtime.scratch import resolve_output_folder
from holdfast.sources.tables import read_tables, write_table

_TABLES = ("score_log", "customer_demographics", "churn_status", "transaction_history")


def retention_target_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the best model's top risk decile of active customers, with their spend and complaints."""
    score_log, demographics, labels, transactions, service, registry = read_tables(
        spark, data_dir, *_TABLES, "customer_service", "model_registry"
    )
    best_model_ids = [
        row["model_id"]
        for row in rank_registered_models(score_log, registry)
        .filter("is_best")
        .collect()
    ]
    scores = get_latest_scores(score_log.filter(col("model_id").isin(best_model_ids)))
    targets = select_top_risk_customers(
        scores, get_active_customers(demographics, labels), transactions, service
    )
    return write_table(
        targets, f"{resolve_output_folder(spark, output_dir)}/retention_targets"
    )


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected churners and spend at risk among active customers, by model and age group."""
    score_log, demographics, labels, transactions = read_tables(
        spark, data_dir, *_TABLES
    )
    return compute_expected_losses(
        get_latest_scores(score_log),
        get_active_customers(demographics, labels),
        transactions,
    )
