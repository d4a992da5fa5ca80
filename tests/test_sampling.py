import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.operators.neighbours import find_nearest_neighbours
from holdfast.operators.oversampling import generate_smote_samples
from holdfast.operators.sampling import (
    fold_sizes,
    allocate_test_counts,
    with_class_weights,
    with_stratified_split,
)
from holdfast.plans import sampling, sampling_sql
from holdfast.runtime.limits import create_small_dataframe
from holdfast.sources.tables import COHORT_FEATURES
from tests.helpers import (
    brute_force_neighbours,
    assert_matches_sql,
    assert_rows_equal,
    run_sql,
    standardized,
    read_pandas_table,
)

CLASS_SIZES = st.integers(2, 10**13)


@given(CLASS_SIZES, CLASS_SIZES)
def test_allocated_test_counts_are_exact_and_proportional(
    retained_count, churned_count
):
    test_counts = allocate_test_counts({1: churned_count, 0: retained_count}, 0.2)
    total = retained_count + churned_count
    assert sum(test_counts.values()) == -(-total // 5)
    assert (
        2 * abs(test_counts[1] * total - sum(test_counts.values()) * churned_count)
        <= total
    )


def test_allocation_breaks_remainder_ties_in_favour_of_class_zero():
    assert allocate_test_counts({1: 2, 0: 2}, 0.2) == {0: 1, 1: 0}


@given(CLASS_SIZES, CLASS_SIZES, st.integers(2, 10))
def test_fold_sizes_differ_by_at_most_one_row(
    positive_count, negative_count, num_folds
):
    sizes = fold_sizes({1: positive_count, 0: negative_count}, num_folds)
    assert (sum(sizes[1]), sum(sizes[0])) == (positive_count, negative_count)
    assert all(
        np.ptp(counts) <= 1
        for counts in (sizes[0], sizes[1], np.add(sizes[0], sizes[1]))
    )


def test_stratified_split_is_exact_unbiased_and_independent_of_partitioning(
    spark, small_dir
):
    split_df = sampling.stratified_split(spark, small_dir)
    split_pdf = split_df.toPandas()
    test_pdf = split_pdf[split_pdf["subset"] == "test"]
    assert sorted(split_pdf["row_id"]) == sorted(
        read_pandas_table(small_dir, "labelled_cohort")["row_id"]
    )
    assert len(test_pdf) == math.ceil(len(split_pdf) / 5)
    assert (
        split_pdf["churn"].map(test_pdf["churn"].value_counts())
        == split_pdf["class_test_rows"]
    ).all()
    assert (
        split_pdf["churn"].map(split_pdf["churn"].value_counts())
        == split_pdf["class_rows"]
    ).all()
    assert (test_pdf["row_id"] < split_pdf["row_id"].median()).mean() == pytest.approx(
        0.5, abs=0.08
    )
    assert_rows_equal(
        with_stratified_split(split_df.select("row_id", "churn").repartition(7)),
        split_df.collect(),
    )


def test_degenerate_classes(spark):
    assert_rows_equal(
        with_class_weights(spark.range(2).selectExpr("id AS row_id", "1 AS churn")),
        [(row_id, 1, 2, 1.0, 1.0) for row_id in (0, 1)],
    )
    with pytest.raises(ValueError, match="one row"):
        with_stratified_split(
            spark.range(9).selectExpr("id AS row_id", "int(id = 0) AS churn")
        )
    with pytest.raises(ValueError, match="missing values"):
        with_stratified_split(
            spark.range(9).selectExpr("id AS row_id", "nullif(id % 3, 2) AS churn")
        )


def create_points_table(spark, points: np.ndarray):
    ids = np.random.default_rng(0).permutation(len(points)) * 3 - 100
    return ids, create_small_dataframe(
        spark,
        list(zip(ids.tolist(), points.tolist())),
        "id bigint, point array<double>",
    )


def generate_edge_case_points() -> np.ndarray:
    rng = np.random.default_rng(2)
    return np.vstack(
        [
            rng.normal(size=(900, 4)),
            rng.integers(4, size=(400, 4)),
            np.full((900, 4), 0.25),
            3 + 1e-9 * rng.normal(size=(500, 4)),
            1e6 * rng.normal(size=(4, 4)),
        ]
    )


@pytest.mark.parametrize(
    ("cell_rows", "cell_values"), [(3, 10**6), (300, 200), (5000, 10**6)]
)
def test_neighbours_are_exact_with_ties_duplicates_dense_clusters_and_outliers(
    spark, monkeypatch, cell_rows, cell_values
):
    monkeypatch.setattr("holdfast.operators.neighbours._MAX_CELL_VALUES", cell_values)
    points = generate_edge_case_points()
    ids, points_df = create_points_table(spark, points)
    assert sorted(
        find_nearest_neighbours(points_df, cell_rows=cell_rows).collect()
    ) == sorted(brute_force_neighbours(ids, points))


@pytest.mark.parametrize("count", [0, 1, 3])
def test_small_inputs_return_all_other_points_as_neighbours(spark, count):
    points = np.arange(2.0 * count).reshape(count, 2)
    ids, points_df = create_points_table(spark, points)
    assert_rows_equal(
        find_nearest_neighbours(points_df), brute_force_neighbours(ids, points)
    )


@pytest.mark.parametrize("width", [12, 60])
def test_approximate_neighbours_reach_target_recall(spark, width):
    points = np.random.default_rng(3).normal(size=(4000, width))
    ids, points_df = create_points_table(spark, points)
    neighbours = find_nearest_neighbours(points_df, recall=0.96, cell_rows=50).collect()
    exact_pairs = {
        (point_id, neighbour_id)
        for point_id, _, neighbour_id, _ in brute_force_neighbours(ids, points)
    }
    assert Counter(row["id"] for row in neighbours) == dict.fromkeys(ids, 5)
    assert (
        0.94
        < np.mean(
            [(row["id"], row["neighbour_id"]) in exact_pairs for row in neighbours]
        )
        < 0.99
    )


def test_approximate_neighbours_are_exact_when_class_fits_in_one_leaf(
    spark, awkward_dir
):
    assert_matches_sql(
        sampling.minority_neighbours_approx(spark, awkward_dir),
        sampling_sql.NEAREST_MINORITY_NEIGHBOURS,
        awkward_dir,
    )


def test_approximate_neighbours_handle_edge_cases_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("holdfast.operators.projection_forest._BRANCH_VALUES", 1000)
    points = generate_edge_case_points()
    ids, points_df = create_points_table(spark, points)
    neighbours = sorted(
        find_nearest_neighbours(points_df, recall=0.96, cell_rows=60).collect()
    )
    assert neighbours == sorted(
        find_nearest_neighbours(
            points_df.repartition(5), recall=0.96, cell_rows=60
        ).collect()
    )
    radii = {
        point_id: distance
        for point_id, rank, _, distance in brute_force_neighbours(ids, points)
        if rank == 5
    }
    assert Counter(row["id"] for row in neighbours) == dict.fromkeys(ids, 5)
    assert np.mean([row["distance"] <= radii[row["id"]] for row in neighbours]) > 0.94


def test_minority_neighbours_reach_target_recall_when_class_spans_many_leaves(
    spark, tmp_path
):
    points = np.random.default_rng(5).normal(size=(40_000, len(COHORT_FEATURES)))
    labels = [1] * 16_000 + [0] * 24_000
    cohort_pdf = pd.DataFrame(points, columns=COHORT_FEATURES).assign(
        row_id=range(40_000), churn=labels
    )
    cohort_pdf.to_parquet(tmp_path / "labelled_cohort.parquet")
    neighbours_pdf = sampling.minority_neighbours_approx(
        spark, str(tmp_path)
    ).toPandas()
    minority = standardized(points, points)[:16_000]
    radii = {
        row_id: np.sort(np.linalg.norm(minority - minority[row_id], axis=1))[5]
        for row_id in range(0, 16_000, 20)
    }
    sample_pdf = neighbours_pdf[neighbours_pdf["row_id"].isin(radii)]
    assert (
        len(neighbours_pdf) == 5 * 16_000
        and 0.93
        < (sample_pdf["distance"] <= sample_pdf["row_id"].map(radii) + 1e-9).mean()
        < 1
    )


def test_smote_balances_classes_by_interpolating_between_nearest_neighbours(
    spark, small_dir
):
    oversampled_pdf = sampling.smote_oversample(spark, small_dir).toPandas()
    features = list(COHORT_FEATURES)
    original_pdf = oversampled_pdf[~oversampled_pdf["is_synthetic"]].set_index("row_id")
    synthetic_pdf = oversampled_pdf[oversampled_pdf["is_synthetic"]]
    assert sorted(original_pdf.index) == sorted(
        read_pandas_table(small_dir, "labelled_cohort")["row_id"]
    )
    assert (
        oversampled_pdf["churn"].mean() == 0.5 and synthetic_pdf["row_id"].isna().all()
    )

    base, neighbour = (
        original_pdf.loc[synthetic_pdf[id_col], features].to_numpy()
        for id_col in ("base_id", "neighbour_id")
    )
    assert synthetic_pdf[features].to_numpy() == pytest.approx(
        base + synthetic_pdf[["gap"]].to_numpy() * (neighbour - base)
    )
    exact_pairs = run_sql(sampling_sql.NEAREST_MINORITY_NEIGHBOURS, small_dir)
    pairs_pdf = exact_pairs.to_pandas().rename(columns={"row_id": "base_id"})
    rank_counts = synthetic_pdf.merge(pairs_pdf, on=["base_id", "neighbour_id"])[
        "neighbour_rank"
    ].value_counts()
    assert rank_counts.sum() == len(synthetic_pdf) and rank_counts.to_numpy() / len(
        synthetic_pdf
    ) == pytest.approx([0.2] * 5, abs=0.05)
    assert synthetic_pdf["gap"].quantile([0, 0.5, 1]).tolist() == pytest.approx(
        [0, 0.5, 1], abs=0.05
    )
    assert synthetic_pdf["base_id"].nunique() > 0.9 * original_pdf["churn"].sum()


def test_smote_is_deterministic_and_requires_six_minority_rows(spark):
    def create_labelled_points(minority_count):
        return spark.range(26).selectExpr(
            "id AS row_id",
            f"int(id >= {minority_count}) AS churn",
            "array(double(id), 2d * id) AS point",
        )

    synthetic_rows = generate_smote_samples(
        create_labelled_points(6), {0: 6, 1: 20}
    ).collect()
    assert len(synthetic_rows) == 14
    assert all(
        row["churn"] == 0 and 0 <= 2 * row["point"][0] == row["point"][1] <= 10
        for row in synthetic_rows
    )
    assert_rows_equal(
        generate_smote_samples(create_labelled_points(6).repartition(3), {0: 6, 1: 20}),
        synthetic_rows,
    )
    assert (
        generate_smote_samples(create_labelled_points(13), {0: 13, 1: 13}).count() == 0
    )
    with pytest.raises(ValueError, match="at least 6"):
        generate_smote_samples(create_labelled_points(5), {0: 5, 1: 21})


def test_synthetic_table_matches_cohort_class_counts_and_is_deterministic(
    spark, tiny_dir
):
    cohort_pdf = read_pandas_table(tiny_dir, "labelled_cohort")
    synthetic_rows = sampling.synthetic_validation_table(spark, tiny_dir).collect()
    assert sorted(row["row_no"] for row in synthetic_rows) == list(
        range(len(cohort_pdf))
    )
    assert (
        sum(row["cluster_no"] % 2 for row in synthetic_rows)
        == cohort_pdf["churn"].sum()
    )
    assert_rows_equal(
        sampling.synthetic_validation_table(spark, tiny_dir), synthetic_rows
    )
