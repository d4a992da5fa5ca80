"""Retention targeting and expected losses based on churn scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from holdfast.operators.activity import (
    aggregate_contacts_by_customer,
    aggregate_spend_by_customer,
)
from holdfast.operators.deduplication import greatest_per_key
from holdfast.operators.features import FeatureRules
from holdfast.operators.insight import MISSING_SEGMENT
from holdfast.operators.ordering import with_rank
from holdfast.sources.tables import CUSTOMER_KEY

SEGMENT_RULES = FeatureRules(missing_age_label=MISSING_SEGMENT)


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the latest non-null score per model and customer, breaking ties by highest score."""
    non_null_scores = score_log.select(
        "model_id", CUSTOMER_KEY, "scored_at", "score"
    ).dropna(subset=["score"])
    return greatest_per_key(non_null_scores, ["model_id", CUSTOMER_KEY]).drop(
        "scored_at"
    )


def get_active_customers(demographics: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct customers in ``demographics`` never labelled as churned, with their maximum ``age``."""
    known = demographics.select(CUSTOMER_KEY, "age", lit(False).alias("has_left"))
    churned = labels.filter(col("churn_status") == 1).select(
        CUSTOMER_KEY, lit(True).alias("has_left")
    )
    combined = known.unionByName(churned, allowMissingColumns=True).dropna(
        subset=[CUSTOMER_KEY]
    )
    customers = combined.groupBy(CUSTOMER_KEY).agg(
        F.max("age").alias("age"), bool_or("has_left").alias("has_left")
    )
    return customers.filter(~col("has_left")).drop("has_left")


def _with_spend(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    spend = aggregate_spend_by_customer(transactions).select(
        CUSTOMER_KEY, "total_amount_spent"
    )
    return customers.join(spend, CUSTOMER_KEY, "left").fillna(
        0.0, ["total_amount_spent"]
    )


def select_top_risk_customers(
    scores: DataFrame,
    customers: DataFrame,
    transactions: DataFrame,
    interactions: DataFrame,
    percent: int = 10,
) -> DataFrame:
    """Return the top ``percent`` (rounded up) of scored ``customers`` by a model's score, with spend and complaints."""
    candidates = scores.join(customers, CUSTOMER_KEY, "left_semi")
    ranked = with_rank(
        candidates, [col("score").desc(), col(CUSTOMER_KEY)], "risk_rank"
    )
    targets = ranked.filter(
        (col("risk_rank") - 1) * 100 < col("risk_rank_overall") * percent
    )
    targets_with_spend = _with_spend(
        targets.select(CUSTOMER_KEY, "risk_rank", "model_id", "score"), transactions
    )
    complaints = aggregate_contacts_by_customer(interactions).select(
        CUSTOMER_KEY, "complaints"
    )
    return targets_with_spend.join(complaints, CUSTOMER_KEY, "left").fillna(
        0, ["complaints"]
    )


def compute_expected_losses(
    scores: DataFrame, customers: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute the scored customer count, expected churners, total spend and spend at risk per model and age group."""
    scores_with_spend = scores.join(_with_spend(customers, transactions), CUSTOMER_KEY)
    return scores_with_spend.groupBy(
        "model_id", SEGMENT_RULES.age_group(col("age")).alias("age_group")
    ).agg(
        count("*").alias("customer_count"),
        F.sum("score").alias("expected_churners"),
        F.sum("total_amount_spent").alias("total_spend"),
        F.sum(col("score") * col("total_amount_spent")).alias("spend_at_risk"),
    )
