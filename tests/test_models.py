import numpy as np
import pandas as pd
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel

from holdfast.learning import examples, kernel_svm
from holdfast.learning.examples import ClassBalancing, TrainingSet
from holdfast.learning.families import (
    BOOSTING,
    FOREST,
    LOGISTIC,
    SVM,
    Candidate,
    fit_candidate,
    fit_candidates,
    optimize_for_batch_scoring,
    get_top_features,
)
from holdfast.learning.stages import VECTOR, score_with_each
from holdfast.plans import scoring
from holdfast.sources.tables import COHORT_FEATURES
from holdfast.streaming.scoring import stream_scoring
from tests.helpers import (
    assert_rows_equal,
    auc,
    logistic_scores,
    standardized,
    read_pandas_table,
)

FEATURES = list(COHORT_FEATURES)
RING_FEATURES = ["x", "y", "noise", "constant"]


def create_rings_df(spark, seed: int):
    """Create two concentric rings that are not linearly separable, with churned customers on the outer ring."""
    rng = np.random.default_rng(seed)
    churn = (np.arange(400) % 5 == 0).astype(int)
    angle = rng.uniform(0, 2 * np.pi, 400)
    radius = 1 + 2 * churn + 0.2 * rng.normal(size=400)
    columns = {
        "x": radius * np.cos(angle),
        "y": radius * np.sin(angle),
        "noise": rng.normal(size=400),
        "constant": 1.0,
    }
    return (
        spark.createDataFrame(
            pd.DataFrame({"row_id": range(400), **columns, "churn": churn})
        )
        .coalesce(1)
        .cache()
    )


@pytest.fixture(scope="module")
def ring_set(spark):
    return TrainingSet.of(create_rings_df(spark, 0), RING_FEATURES)


@pytest.mark.parametrize(
    "candidate",
    [
        Candidate(LOGISTIC, c=1.0),
        Candidate(FOREST, trees=30),
        Candidate(BOOSTING, trees=20, learning_rate=0.1),
        Candidate(SVM, c=1.0),
    ],
    ids=lambda candidate: candidate.model,
)
def test_nonlinear_models_separate_rings_and_reloading_preserves_scores(
    spark, ring_set, candidate, out
):
    model = fit_candidate(ring_set, candidate)
    test_df = create_rings_df(spark, 1)
    scored_pdf = model.transform(test_df).toPandas()
    assert (auc(scored_pdf["churn"], scored_pdf["score"]) > 0.98) == (
        candidate.model != LOGISTIC
    )
    assert (
        scored_pdf["prediction"]
        == (
            scored_pdf["margin"] > 0
            if candidate.model == SVM
            else scored_pdf["score"] > 0.5
        )
    ).all()
    assert (
        PipelineModel.load(scoring.save_model(model, out))
        .transform(test_df)
        .toPandas()
        .equals(scored_pdf)
    )

    importances = {
        name: importance
        for _, name, importance in get_top_features(
            spark, model, RING_FEATURES
        ).collect()
    }
    if candidate.trees:
        assert set(list(importances)[:2]) == {"x", "y"} and importances["constant"] == 0
        assert sum(importances.values()) == pytest.approx(1)
    else:
        assert not importances


def test_gradient_boosting_matches_greedy_reference_implementation(spark):
    rng = np.random.default_rng(4)
    features = rng.integers(9, size=(500, 3)).astype(float)
    labels = (features[:, 0] * features[:, 1] + 15 * rng.normal(size=500) > 25).astype(
        int
    )
    train_df = spark.createDataFrame(
        pd.DataFrame(features, columns=list("abc")).assign(
            row_id=range(500), churn=labels
        )
    )

    def fit_predict_tree(
        targets: np.ndarray, node_mask: np.ndarray = np.ones(500, bool), depth: int = 3
    ) -> np.ndarray:
        splits = [
            node_mask & (column <= value)
            for column in features.T
            for value in np.unique(column[node_mask])[:-1]
        ]
        if depth == 0 or not splits:
            return node_mask * targets[node_mask].mean()
        left_mask = max(
            splits,
            key=lambda split: sum(
                targets[mask].sum() ** 2 / mask.sum()
                for mask in (split, node_mask & ~split)
            ),
        )
        return fit_predict_tree(targets, left_mask, depth - 1) + fit_predict_tree(
            targets, node_mask & ~left_mask, depth - 1
        )

    signed_labels = 2.0 * labels - 1
    margins = fit_predict_tree(signed_labels)
    for _ in range(4):
        margins += 0.3 * fit_predict_tree(
            4 * signed_labels / (1 + np.exp(2 * signed_labels * margins))
        )
    model = fit_candidate(
        TrainingSet.of(train_df, list("abc"), ClassBalancing.NONE),
        Candidate(BOOSTING, trees=5, learning_rate=0.3),
    )
    assert model.transform(train_df).toPandas()["score"].to_numpy() == pytest.approx(
        1 / (1 + np.exp(-2 * margins))
    )


def test_truncated_ensemble_matches_independent_fit(spark, ring_set):
    small_candidate, large_candidate = (
        Candidate(BOOSTING, trees=num_trees, learning_rate=0.1) for num_trees in (4, 7)
    )
    truncated_model = fit_candidates(
        ring_set,
        [
            large_candidate,
            Candidate(BOOSTING, trees=2, learning_rate=0.5),
            small_candidate,
        ],
    )[2]
    assert_rows_equal(
        truncated_model.transform(create_rings_df(spark, 1)),
        fit_candidate(ring_set, small_candidate)
        .transform(create_rings_df(spark, 1))
        .collect(),
    )


def test_multi_model_scoring_handles_feature_and_output_name_collision(spark):
    df = spark.range(40).selectExpr(
        "id AS row_id", "double(id) AS score", "int(id % 7 < id / 10) AS churn"
    )
    model = fit_candidate(
        TrainingSet.of(df, ["score"], ClassBalancing.NONE), Candidate(LOGISTIC, c=1.0)
    )
    single_model_scores = model.transform(df).select("row_id", "score").collect()
    assert_rows_equal(
        score_with_each([model, model], df).select("row_id", "score"),
        single_model_scores * 2,
    )


def test_random_forest_is_independent_of_parallelism_and_partitioning(
    spark, monkeypatch
):
    def fit_and_score(parallelism: int) -> list:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        training_set = TrainingSet.of(
            create_rings_df(spark, 0).repartition(parallelism),
            RING_FEATURES,
            max_fit_rows=300,
        )
        return (
            fit_candidate(training_set, Candidate(FOREST, trees=20))
            .transform(create_rings_df(spark, 1))
            .collect()
        )

    monkeypatch.setattr(examples, "_MIN_ROWS_PER_TASK", 100)
    assert fit_and_score(2) == fit_and_score(8)


@pytest.mark.parametrize(
    "levels", [1, 4], ids=["trees without a split", "mixed leaves"]
)
def test_batch_scoring_optimization_preserves_random_forest_scores(spark, levels):
    rng = np.random.default_rng(7)
    feature_names = list("abc")
    features = 2.0 * rng.integers(levels, size=(300, 3))
    labels = (features.sum(axis=1) + 4 * rng.normal(size=300) > 3 * levels).astype(int)
    train_df = spark.createDataFrame(
        pd.DataFrame(features, columns=feature_names).assign(
            row_id=range(300), churn=labels
        )
    )
    model = fit_candidate(
        TrainingSet.of(train_df, feature_names, ClassBalancing.WEIGHTS),
        Candidate(FOREST, trees=25),
    )

    # Training values are even, so odd values exercise the exact split thresholds.
    test_df = spark.createDataFrame(
        pd.DataFrame(
            rng.choice([*range(-1, 8), np.nan], size=(500, 3)), columns=feature_names
        )
    )
    assert (
        optimize_for_batch_scoring(spark, model)
        .transform(test_df)
        .toPandas()
        .equals(model.transform(test_df).toPandas())
    )


def test_max_fit_rows_preserves_class_proportions_and_scores_all_rows(spark, small_dir):
    assert examples.get_class_sample_sizes({0: 8000, 1: 2000}, 500) == {0: 400, 1: 100}
    assert examples.get_class_sample_sizes({0: 30, 1: 10**9}, 500) == {0: 30, 1: 470}
    training_set = TrainingSet.of(
        create_rings_df(spark, 0), RING_FEATURES, ClassBalancing.NONE, max_fit_rows=100
    )
    assert (
        dict(training_set.rows.groupBy("churn").count().collect())
        == training_set.class_rows
        == {0: 80, 1: 20}
    )
    assert (
        scoring.score_forest(spark, small_dir, max_fit_rows=100)
        .where("score BETWEEN 0 AND 1")
        .count()
        == 2000
    )


def test_kernel_svm_scales_gamma_and_calibrates_on_out_of_fold_margins(
    ring_set, monkeypatch, caplog
):
    fits, fit_linear = [], kernel_svm._fit_linear

    def fit_and_record(train_df, row_count, c):
        model = fit_linear(train_df, row_count, c)
        fits.append(
            (train_df.select(examples.DRAW).toPandas()[examples.DRAW], row_count, model)
        )
        return model

    monkeypatch.setattr(kernel_svm, "_fit_linear", fit_and_record)
    monkeypatch.setattr(kernel_svm, "MAX_ITERATIONS", 3)
    _, kernel, _, calibrator = fit_candidate(
        ring_set, Candidate(SVM, c=1.0, landmarks=16)
    ).stages
    assert "did not converge in 3 iterations" in caplog.text
    features = np.array([row[VECTOR] for row in ring_set.rows.collect()])
    assert kernel.getOrDefault("gamma") == pytest.approx(1 / (4 * features.var()))
    assert len(kernel.getOrDefault("landmarks")) == 16

    kernel_pdf = (
        kernel.transform(ring_set.rows).toPandas().rename(columns={"churn": "actual"})
    )
    for train_keys, row_count, model in fits:
        holdout_mask = ~kernel_pdf[examples.DRAW].isin(train_keys)
        kernel_pdf.loc[holdout_mask, "margin"] = [
            model.coefficients.dot(vector) + model.intercept
            for vector in kernel_pdf[VECTOR][holdout_mask]
        ]
        assert row_count == len(train_keys)
    assert len(fits) == 6 and kernel_pdf["margin"].notna().all()
    positive_count = ring_set.class_rows[1]
    probabilities = 1 / (
        1
        + np.exp(
            -calibrator.getOrDefault("slope") * kernel_pdf["margin"]
            - calibrator.getOrDefault("intercept")
        )
    )
    residuals = probabilities - (kernel_pdf["actual"] * positive_count + 1) / (
        positive_count + 2
    )
    assert [
        residuals.mean(),
        (residuals * kernel_pdf["margin"]).mean(),
    ] == pytest.approx([0, 0], abs=1e-7)


@pytest.mark.parametrize(
    ("report", "least_auc"),
    [
        (scoring.score_forest, 0.78),
        (scoring.score_boosted, 0.79),
        (scoring.score_kernel_svm, 0.75),
    ],
)
def test_cohort_holdout_auc_meets_threshold(spark, small_dir, report, least_auc):
    cohort_pdf = read_pandas_table(small_dir, "labelled_cohort")
    scored_pdf = (
        report(spark, small_dir)
        .toPandas()
        .merge(cohort_pdf, on=["row_id", "churn"], validate="1:1")
    )
    test_pdf = scored_pdf[scored_pdf["subset"] == "test"]
    assert (
        len(scored_pdf) == len(cohort_pdf)
        and len(test_pdf) == len(cohort_pdf) / 5
        and scored_pdf["score"].between(0, 1).all()
    )
    assert auc(test_pdf["churn"], test_pdf["score"]) >= least_auc
    assert scored_pdf.groupby(FEATURES)["score"].nunique().max() == 1


def test_holdout_rows_do_not_leak_into_training(spark, small_dir, tmp_path):
    scored_pdf = scoring.score_logistic(spark, small_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf["subset"] == "test"]
    assert auc(test_pdf["churn"], test_pdf["score"]) >= 0.67

    cohort_pdf = read_pandas_table(small_dir, "labelled_cohort")[::-1].copy()
    cohort_pdf.loc[cohort_pdf["row_id"].isin(test_pdf["row_id"]), FEATURES] = 999.0
    cohort_pdf.to_parquet(tmp_path / "labelled_cohort.parquet", index=False)
    rescored_df = scoring.score_logistic(spark, str(tmp_path)).where("subset = 'train'")
    assert_rows_equal(
        rescored_df,
        scored_pdf.drop(test_pdf.index).itertuples(index=False),
        tolerance=0,
    )


def test_batch_and_streaming_score_each_request_once_and_match_reference(
    spark, awkward_dir
):
    cohort_pdf = read_pandas_table(awkward_dir, "labelled_cohort")
    requests_pdf = read_pandas_table(awkward_dir, "scoring_requests").drop_duplicates(
        "request_id"
    )
    expected_scores = logistic_scores(
        requests_pdf[FEATURES].to_numpy(),
        cohort_pdf[FEATURES].to_numpy(),
        cohort_pdf["churn"].to_numpy(),
    ).tolist()
    null_counts = requests_pdf[FEATURES].isna().sum(axis=1)
    timestamps = [
        timestamp.to_pydatetime() for timestamp in requests_pdf["received_at"]
    ]
    assert_rows_equal(
        scoring.saved_model_scoring(spark, awkward_dir),
        zip(requests_pdf["request_id"], null_counts, expected_scores),
        tolerance=1e-6,
    )
    assert_rows_equal(
        stream_scoring(spark, awkward_dir),
        zip(requests_pdf["request_id"], timestamps, expected_scores),
        tolerance=1e-6,
    )


def test_training_set_rejects_single_class(spark):
    with pytest.raises(ValueError, match="classes 0 and 1"):
        TrainingSet.of(
            create_rings_df(spark, 0).where("churn = 1"),
            RING_FEATURES,
            ClassBalancing.WEIGHTS,
        )


def test_every_customer_is_scored(spark, small_dir):
    scored_pdf = scoring.score_all_customers(spark, small_dir).toPandas()
    test_pdf = scored_pdf[scored_pdf["subset"] == "test"]
    assert sorted(scored_pdf["customer_id"]) == sorted(
        read_pandas_table(small_dir, "customer_demographics")["customer_id"]
        .dropna()
        .unique()
    )
    assert (
        scored_pdf["churn"].isna() == (scored_pdf["subset"] == "unlabelled")
    ).all() and scored_pdf["score"].between(0, 1).all()
    assert 0.65 <= auc(test_pdf["churn"], test_pdf["score"]) <= 0.92
