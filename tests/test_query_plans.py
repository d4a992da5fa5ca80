"""Check physical plans for performance problems that small test datasets would not reveal."""

import re

import pytest

from holdfast.operators.activity import activity_totals
from holdfast.operators.ordering import RANGE_COLUMN
from holdfast.plans import evaluation, extracts, sampling
from holdfast.sources.tables import CustomerTables


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def find_plan_nodes(plan: str, node_name: str) -> list[str]:
    return re.findall(rf"^\(\d+\) {node_name}\s*\n(?:.+\n)+", plan, re.M)


def test_activity_totals_scans_once_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, tiny_dir, plan_of
):
    tables = CustomerTables.read(spark, tiny_dir)
    plan = plan_of(activity_totals(tables.transactions, tables.service))
    assert (
        len(find_plan_nodes(plan, "Scan parquet")) == 2
        and len(find_plan_nodes(plan, "Exchange")) == 1
    )
    assert (
        "partial_sum" in plan
        and "agent_note" not in plan
        and "product_category" not in plan
    )
    assert plan.count("RLIKE") == 2


@pytest.mark.parametrize(
    ("report", "sorted_by"),
    [
        (evaluation.auc_by_segment, "score"),
        (evaluation.risk_decile_lift, "score"),
        (sampling.stratified_split, "row_id"),
        (sampling.stratified_folds, "row_id"),
    ],
)
def test_row_level_windows_are_partitioned_by_range(
    spark, tiny_dir, plan_of, report, sorted_by
):
    windows = find_plan_nodes(plan_of(report(spark, tiny_dir)), "Window")
    row_window_specs = [
        window.split("Arguments:")[1]
        for window in windows
        if re.search(rf"{sorted_by}#\w+ (A|DE)SC", window)
    ]
    assert row_window_specs and all(RANGE_COLUMN in spec for spec in row_window_specs)


@pytest.mark.parametrize(
    "report", [extracts.csv_schema_inference, evaluation.score_density]
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, tiny_dir, plan_of, report):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", plan_of(report(spark, tiny_dir))
    )
