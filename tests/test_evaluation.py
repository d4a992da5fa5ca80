import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from holdfast.operators.calibration import fit_sigmoids
from holdfast.operators.ranking import approximate_auc, roc_auc, roc_points
from holdfast.plans import evaluation, evaluation_sql
from tests.helpers import assert_rows_equal, read_csv_rows, run_sql, read_pandas_table


def test_approximate_auc_is_within_tolerance_for_clustered_scores_ties_and_rare_positives(
    spark,
):
    df = spark.range(60_000).selectExpr("id", "rand(1) AS u", "int(id % 5 = 0) AS y")
    distributions = {
        "plain": "(u + y / 2) / 2, y",
        "bunched": "0.5 + (u + y / 3) * 1e-10, y",
        "tied": "floor(2 * u + y / 2) / 4, y",
        "constant": "0.2d, y",
        "rare": "u, int(id < 3)",
    }
    stack_args = ", ".join(
        f"'{name}', {columns}" for name, columns in distributions.items()
    )
    scored_df = df.selectExpr(
        f"stack({len(distributions)}, {stack_args}) AS (g, score, actual)"
    )
    assert_rows_equal(
        approximate_auc(scored_df, ["g"]),
        roc_auc(scored_df, ["g"]).collect(),
        tolerance=0.002,
    )


def test_approximate_auc_is_within_tolerance_on_score_log(spark, awkward_dir):
    expected = [
        tuple(row.values())
        for row in run_sql(evaluation_sql.EXACT_AUC, awkward_dir).to_pylist()
    ]
    assert_rows_equal(
        evaluation.auc_approx(spark, awkward_dir), expected, tolerance=0.002
    )


def assert_minimizes_log_loss(fit, margins_pdf: pd.DataFrame) -> None:
    margins = margins_pdf["margin"]
    positives = (margins_pdf["actual"] == 1).sum()
    negatives = (margins_pdf["actual"] == 0).sum()
    targets = np.where(
        margins_pdf["actual"] == 1,
        (positives + 1) / (positives + 2),
        1 / (negatives + 2),
    )
    logits = fit["slope"] * margins + fit["intercept"]
    residuals = 0.5 + np.tanh(logits / 2) / 2 - targets
    assert (fit["positives"], fit["negatives"]) == (positives, negatives)
    gradient = [
        residuals.mean(),
        (residuals * (margins - margins.mean())).mean() / margins.std(),
    ]
    assert gradient == pytest.approx([0, 0], abs=1e-9)
    assert fit["log_loss"] == pytest.approx(
        (np.logaddexp(0, logits) - targets * logits).mean(), abs=1e-9
    )


def test_margin_calibration_minimizes_log_loss(spark, awkward_dir):
    score_log_pdf = read_pandas_table(awkward_dir, "score_log").dropna(
        subset=["margin", "actual"]
    )
    fits = sorted(evaluation.margin_calibration(spark, awkward_dir).collect())
    assert [fit["model_id"] for fit in fits] == [1, 4]
    for fit in fits:
        assert_minimizes_log_loss(
            fit, score_log_pdf[score_log_pdf["model_id"] == fit["model_id"]]
        )


def test_calibration_converges_for_separable_shifted_and_outlying_margins(spark):
    grid = np.linspace(-1, 1, 400)
    margins = {
        "separable": grid,
        "shifted": 1e4 - 1e-1 * grid,
        "outlier": np.r_[grid[:-1], 1e4],
        "constant": 0 * grid,
    }
    margins_pdf = pd.concat(
        pd.DataFrame({"g": name, "margin": values, "actual": (grid > 0.9).astype(int)})
        for name, values in margins.items()
    )
    fits = fit_sigmoids(spark.createDataFrame(margins_pdf).coalesce(1), ["g"]).collect()
    assert sorted(fit["g"] for fit in fits) == ["outlier", "separable", "shifted"]
    for fit in fits:
        assert_minimizes_log_loss(fit, margins_pdf[margins_pdf["g"] == fit["g"]])


def test_leaderboard_is_sorted_by_rank_and_reports_are_partitioned_by_slug(
    spark, tiny_dir, tmp_path
):
    evaluation.leaderboard(spark, tiny_dir, str(tmp_path))
    assert [record[5] for record in read_csv_rows(f"{tmp_path}/comparison")] == [
        "model_rank",
        *"12345678",
    ]
    (tmp_path / "reports" / "model_slug=Withdrawn").mkdir(parents=True)
    evaluation.classification_report(spark, tiny_dir, str(tmp_path))
    slugs = {
        path.name.removeprefix("model_slug=")
        for path in tmp_path.glob("reports/model_slug=*")
    }
    assert "Random_Forest" in slugs and "Withdrawn" not in slugs


def test_calibration_scales_to_many_models(spark):
    df = spark.range(2 * 100_500).selectExpr(
        "id div 2 AS g", "double(id) AS margin", "int(id % 2) AS actual"
    )
    assert_rows_equal(
        fit_sigmoids(df, ["g"]).groupBy(F.round("slope", 6)).count(),
        [(1.386294, 100_500)],
    )
