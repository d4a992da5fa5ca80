from types import SimpleNamespace

import pytest

from holdfast.runtime.concurrency import map_concurrently
from holdfast.runtime.filesystem import CommitLog, create_json
from holdfast.runtime.limits import collect_at_most, materialize_if_small
from holdfast.runtime.scratch import checkpoint_root, create_scratch_folder
from holdfast.runtime.session import session_settings


def mock_cluster_session(conf):
    """Return a mock cluster session with no checkpoint directory set on its context."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        checkpoint_root(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(mock_cluster_session({}))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_folder(spark, "test")
    second = create_scratch_folder(spark, "test")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


def test_collect_and_materialize_enforce_row_limits(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 2 rows"):
        collect_at_most(spark.range(3), 2, "rows")
    assert materialize_if_small(spark.range(3), max_rows=3).count() == 3
    assert materialize_if_small(spark.range(3), max_rows=2) is None


@pytest.mark.parametrize("value", ["repeat('x', 400)", "array(repeat('x', 400))"])
def test_materialize_enforces_byte_limit_before_collecting_values(
    spark, monkeypatch, value
):
    input_df = spark.range(0, 3, 1, 3).selectExpr(
        "id", f"{value} AS `a.b`", "string(null) AS fits"
    )
    collected = []
    to_arrow = type(input_df).toArrow
    monkeypatch.setattr("holdfast.runtime.limits.MAX_SMALL_BYTES", 1000)
    monkeypatch.setattr(
        type(input_df),
        "toArrow",
        lambda df: collected.append(to_arrow(df)) or collected[-1],
    )
    assert materialize_if_small(input_df) is None and collected[0].nbytes < 100
    for small_df in (input_df.filter("id < 2"), input_df.filter("id < 0")):
        materialized_df = materialize_if_small(small_df)
        assert (materialized_df.schema, sorted(materialized_df.collect())) == (
            small_df.schema,
            small_df.collect(),
        )


def test_commit_log_returns_latest_entry_and_rejects_overwrites(spark, out):
    commit_log = CommitLog(spark, f"{out}/odd [name]*")
    assert commit_log.latest() is None
    for number in range(11):
        commit_log.append({"number": number})
    assert commit_log.latest() == {"number": 10}
    with pytest.raises(FileExistsError):
        create_json(spark, f"{out}/odd [name]*/000000000001.json", {})


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(
        spark, lambda num_rows: spark.range(num_rows).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda number: 1 / number, [1, 0])


def test_session_settings_are_restored_after_error(spark):
    with pytest.raises(KeyError), session_settings(
        spark, {"spark.sql.caseSensitive": "true"}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
