"""Streaming model inference for scoring requests."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.scoring import MODEL_FOLDER, publish_request_model
from holdfast.runtime.filesystem import exists
from holdfast.runtime.scratch import resolve_output_folder
from holdfast.sources.merge_table import MergeTable
from holdfast.sources.tables import read_table
from holdfast.streaming.jobs import StreamJob, deduplicate_stream, start_merge_query
from holdfast.streaming.replay import replay_table


def start_scoring(
    requests: DataFrame, model_path: str, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Load a saved model and start a job that appends one score per request to ``<output_dir>/scores``.

    Duplicate requests are dropped regardless of how late they arrive.
    """
    scores = (
        PipelineModel.load(model_path)
        .transform(requests)
        .select("request_id", "received_at", "score")
    )
    deduped_scores = deduplicate_stream(scores, ["request_id"])
    table = MergeTable(
        requests.sparkSession, f"{output_dir}/scores", deduped_scores.schema
    )
    return StreamJob(
        [
            start_merge_query(
                deduped_scores,
                table,
                lambda batch_df, _: batch_df,
                output_dir,
                interval,
            )
        ],
        table.read,
    )


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the scoring requests and return one score per request. A resumed run reuses its original model."""
    output_dir = resolve_output_folder(spark, output_dir)
    if not exists(spark, f"{output_dir}/_checkpoint"):
        publish_request_model(
            read_table(spark, data_dir, "labelled_cohort"), output_dir
        )
    requests = replay_table(spark, data_dir, "scoring_requests", output_dir)
    return start_scoring(requests, f"{output_dir}/{MODEL_FOLDER}", output_dir).finish()
