"""Comparing results, and slow but obvious versions of what the library computes."""

import csv
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def _sort_key(row: Sequence) -> list[str]:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact + [
        f"{round(value, 4) + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """The same rows in any order, doubles to within ``tolerance``."""
    actual = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        for left, right in zip(got, wanted, strict=True):
            are_doubles = isinstance(left, float) and isinstance(right, float)
            is_equal = (
                math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
                if are_doubles
                else left == right
            )
            assert (
                is_equal
            ), f"{left!r} is not {right!r}:\n{tuple(got)}\n{tuple(wanted)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, [tuple(row.values()) for row in expected.to_pylist()])


def read_csv_rows(folder: str) -> list[list[str]]:
    """The header and then all records of a folder of CSV files, as another tool reads them."""
    header, records = None, []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            header, *own = csv.reader(file)
            records += own
    return [header, *records]


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    lead = scores[labels == 1][:, None] - scores[labels == 0]
    return float((lead > 0).mean() + (lead == 0).mean() / 2)


def standardized(values: np.ndarray, fitted_on: np.ndarray) -> np.ndarray:
    is_constant = fitted_on.min(axis=0) == fitted_on.max(axis=0)
    return np.nan_to_num(
        (values - fitted_on.mean(axis=0))
        / np.where(is_constant, np.inf, fitted_on.std(axis=0))
    )


def fit_balanced_logistic(
    points: np.ndarray, labels: np.ndarray, c: float = 1.0
) -> np.ndarray:
    """The coefficients and then the intercept of the class-weighted, penalized model, by Newton's method."""
    design = np.column_stack([points, np.ones(len(points))])
    weights = c * len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0] * points.shape[1] + [0.0])
    terms = np.zeros(design.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-design @ terms))
        curvature = design.T * (weights * chance * (1 - chance)) @ design + penalty
        terms -= np.linalg.solve(
            curvature, design.T @ (weights * (chance - labels)) + penalty @ terms
        )
    return terms


def logistic_scores(
    values: np.ndarray, fitted_on: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    terms = fit_balanced_logistic(standardized(fitted_on, fitted_on), labels)
    return 1 / (1 + np.exp(-standardized(values, fitted_on) @ terms[:-1] - terms[-1]))


def brute_force_neighbours(
    ids: np.ndarray, points: np.ndarray, k: int = 5
) -> list[tuple]:
    pairs = []
    for own, point in zip(ids, points):
        distances = np.sqrt(((points - point) ** 2).sum(axis=1))
        others = [
            index
            for index in np.lexsort((ids, distances))[: k + 1]
            if ids[index] != own
        ][:k]
        pairs += [
            (int(own), rank, int(ids[index]), float(distances[index]))
            for rank, index in enumerate(others, 1)
        ]
    return pairs
