"""Tests for the training jobs, each using its own small hyperparameter grid."""

import json
import threading

import pytest

from holdfast import cli
from holdfast.learning.families import LOGISTIC
from holdfast.sources.tables import read_table
from tests.helpers import read_csv_rows


def test_train_cli_with_validation_table(spark, tmp_path, out):
    def write_input_csv(filename: str, num_rows: int, category_col: str) -> str:
        labels = [int(i % 4 == 0) for i in range(num_rows)]
        lines = [
            f"{i},{i % 3 + 5 * label},0{1 + i % 9}/31/2024,{label},g{i % 5}"
            for i, label in enumerate(labels)
        ]
        (tmp_path / filename).write_text(
            "\n".join([f"CustomerID,Calls,LastLoginDate,Churn,{category_col}", *lines])
        )
        return str(tmp_path / filename)

    train_path = write_input_csv("own.csv", 120, "Group")
    validation_path = write_input_csv("foreign.csv", 30, "Other")
    cli.main(
        [
            "prepare",
            "--input",
            train_path,
            "--output",
            out,
            "--date-format",
            "MM/dd/yyyy",
            "--single-line",
        ],
        spark,
    )
    command = [
        "train",
        "--input",
        f"{out}/prepared",
        "--preparation",
        f"{out}/preparation",
        "--output",
        out,
    ]
    command += [
        "--grid",
        json.dumps([{"model": LOGISTIC, "c": 1.0}]),
        "--max-fit-rows",
        "60",
    ]
    cli.main([*command, "--validation", validation_path], spark)
    comparison = dict(zip(*read_csv_rows(f"{out}/comparison")))
    assert (comparison["train_rows"], comparison["validation_auc"]) == ("96", "1.0")
    assert "synthetic_auc" not in comparison

    (tmp_path / "unlabelled.csv").write_text("Calls\n1\n")
    with pytest.raises(ValueError, match="churn is missing from the validation table"):
        cli.main([*command, "--validation", str(tmp_path / "unlabelled.csv")], spark)


def record_scoring_task_counts(module, monkeypatch) -> list[int]:
    """Patch ``module.score_with_each`` and return a list that records the task count of each call.

    Also sets the default parallelism to 2 and lowers the minimum rows per task to allow small partitions.
    """
    task_counts = []
    score_with_each = module.score_with_each

    def record_and_score(models, df):
        task_counts.append(df.rdd.getNumPartitions())
        return score_with_each(models, df)

    monkeypatch.setattr(module, "score_with_each", record_and_score)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 2)
    monkeypatch.setattr("holdfast.learning.examples._MIN_ROWS_PER_TASK", 50)
    return task_counts
