"""Jobs that ingest a folder of labelled CSV extracts and pass data between stages as CSV.

The reports run the same jobs on the files archived in the ``csv_extracts`` table.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.learning.preparation import Preparation
from holdfast.plans.preparation import REPORTING_TIME, store_prepared
from holdfast.runtime.concurrency import run_concurrently
from holdfast.runtime.limits import create_small_dataframe
from holdfast.runtime.scratch import materialize, resolve_output_folder
from holdfast.sources.csv_tables import read_csv, write_csv
from holdfast.sources.extracts import (
    CUSTOMER_EXTRACT,
    infer_extract_schemas,
    scan_extracts,
    find_unlabelled_files,
)
from holdfast.sources.folders import read_files, report_rejections, restore_archive
from holdfast.sources.tables import CUSTOMER_KEY, LABEL, read_table

logger = logging.getLogger(__name__)

_RECORD_KEYS = ("file_id", "record_no")
_SHAPE_SCHEMA = "moment string, row_count bigint, column_count int"


def scan_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return typed records from all extracts in a folder, parsing each record once.

    Files without the label column are listed in ``<output_dir>/rejected_files``, and records with too many fields are
    written unmodified to ``<output_dir>/quarantine``.
    """
    files = read_files(spark, input_dir)
    records, _ = run_concurrently(
        spark,
        partial(materialize, scan_extracts(files, date_formats=date_formats)),
        partial(report_rejections, find_unlabelled_files(files), input_dir, output_dir),
    )
    has_extra_fields = col("overlong_record").isNotNull()
    write_csv(
        records.filter(has_extra_fields).select(*_RECORD_KEYS, "overlong_record"),
        f"{output_dir}/quarantine",
    )
    return records.filter(~has_extra_fields).drop("overlong_record")


def prepare_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    as_of: datetime | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Preprocess a folder of extracts (stage two), writing the input and output shapes to ``<output_dir>/shapes``."""
    records = scan_folder(spark, input_dir, output_dir, date_formats)
    preparation = Preparation.fit(
        records, carried=(*_RECORD_KEYS, CUSTOMER_KEY, LABEL), as_of=as_of
    )
    prepared = store_prepared(records, preparation, output_dir)

    row_count = records.count()
    shapes = [
        ("before", row_count, len(CUSTOMER_EXTRACT)),
        ("after", row_count, preparation.feature_count() + 1),
    ]
    logger.info("Shapes of the extracts as (moment, rows, columns): %s", shapes)
    write_csv(
        create_small_dataframe(spark, shapes, _SHAPE_SCHEMA), f"{output_dir}/shapes"
    )
    return prepared.select(
        *_RECORD_KEYS,
        *preparation.numeric_features(),
        "indicators",
        "feature_count",
        LABEL,
    )


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the archived extracts with an explicit schema, rejecting invalid files and quarantining bad records."""
    input_dir = restore_archive(spark, data_dir, "csv_extracts")
    return scan_folder(spark, input_dir, resolve_output_folder(spark, output_dir))


def csv_prepare_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = REPORTING_TIME,
) -> DataFrame:
    """Return the archived extracts as a model-ready table, and also write it as wide-format CSV."""
    input_dir = restore_archive(spark, data_dir, "csv_extracts")
    return prepare_folder(
        spark, input_dir, resolve_output_folder(spark, output_dir), as_of
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each extract column's type and role, showing where text values would make a numeric column categorical."""
    return infer_extract_schemas(read_table(spark, data_dir, "csv_extracts"))


def csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer service interactions, including free-text notes, to CSV and read them back."""
    path = f"{resolve_output_folder(spark, output_dir)}/customer_service"
    write_csv(read_table(spark, data_dir, "customer_service"), path)
    return read_csv(spark, path)
