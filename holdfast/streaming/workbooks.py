"""Streaming ingestion of workbooks from a directory, deduplicated by content hash."""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    map_filter,
    sha2,
    struct,
    transform_values,
)

from holdfast.functions.names import named
from holdfast.operators.deduplication import greatest_per_key
from holdfast.operators.joins import lookup_join
from holdfast.runtime.concurrency import run_concurrently
from holdfast.runtime.filesystem import make_folder
from holdfast.runtime.limits import MAX_SMALL_ROWS
from holdfast.runtime.scratch import (
    materialize,
    resolve_output_folder,
    scoped_scratch_folder,
)
from holdfast.runtime.session import session_settings
from holdfast.sources.folders import (
    SMALL_FILE_SETTINGS,
    find_empty_batch_files,
    file_listing_settings,
    restore_file_names,
    reread_files,
    unpack_files,
    read_file_stream,
)
from holdfast.sources.merge_table import BatchId, MergeTable
from holdfast.sources.open_layout import (
    CELL_COUNTS,
    COLUMN_KEY,
    add_up_counts,
    column_kinds,
    count_cells,
    open_layout,
    required_columns,
)
from holdfast.sources.tables import CUSTOMER_KEY, read_table
from holdfast.sources.workbook_cells import stored_flag, typed_cell
from holdfast.sources.workbooks import (
    CUSTOMER_SHEETS,
    PARTNER_DATE_FORMATS,
    DecodedWorkbooks,
    Sheet,
    SheetColumn,
    decode_workbooks,
    rejections,
)
from holdfast.streaming.jobs import StreamJob, deduplicate_stream, start_stateful
from holdfast.streaming.replay import DEFAULT_BATCHES

DIGEST_COLUMN = "content_digest"
_ROW_COUNT_COLUMNS = (
    "customer_rows",
    "transaction_rows",
    "service_rows",
    "online_rows",
    "label_rows",
)
# Maps each column data type to the struct field that stores a cell's value as that type.
_VALUE_FIELD_BY_TYPE = {
    "double": "number_value",
    "string": "text_value",
    "boolean": "flag_value",
}
_VALUE_FIELDS_DDL = ", ".join(
    f"{name}: {data_type}" for data_type, name in _VALUE_FIELD_BY_TYPE.items()
)


class WorkbookStore:
    """Output tables for each sheet's standard columns, all delivered files, and validation results per content hash."""

    def __init__(
        self, spark: SparkSession, output_dir: str, date_formats: Sequence[str] = ()
    ):
        def make_keyed_table(name: str, schema: str, key: str) -> MergeTable:
            return MergeTable(
                spark,
                f"{output_dir}/{name}",
                schema,
                [key],
                partial(greatest_per_key, keys=[key]),
            )

        self.date_formats = date_formats
        self.sheets = {
            sheet.table: MergeTable(
                spark, f"{output_dir}/{sheet.table}", self._schema(sheet)
            )
            for sheet in CUSTOMER_SHEETS
        }
        self.deliveries = make_keyed_table(
            "deliveries",
            f"file_id bigint, file_name string, {DIGEST_COLUMN} string",
            "file_id",
        )
        validation_ddl = "status string, problem string, sheet_rows array<bigint>"
        self.contents = make_keyed_table(
            "contents", f"{DIGEST_COLUMN} string, {validation_ddl}", DIGEST_COLUMN
        )

    def _schema(self, sheet: Sheet) -> str:
        columns_ddl = ", ".join(
            f"{column.name} {column.data_type}" for column in sheet.columns
        )
        return f"file_id bigint, row_no bigint, {columns_ddl}"

    def _changes(self, decoded: DecodedWorkbooks) -> list[tuple[MergeTable, DataFrame]]:
        return [
            (self.sheets[name], df)
            for name, df in decoded.tables(CUSTOMER_SHEETS, self.date_formats).items()
        ]

    def load(
        self,
        batch_id: BatchId,
        deliveries: DataFrame,
        new_workbooks: DataFrame,
        scratch_dir: str,
    ) -> None:
        """Record a batch's ``deliveries`` and load ``new_workbooks``, one file per previously unseen content hash.

        ``contents`` is committed last. Until then a replay retries the load, and tables that committed the batch skip it.
        """
        decoded = decode_workbooks(reread_files(new_workbooks), scratch_dir)
        changes = [
            *self._changes(decoded),
            (self.deliveries, deliveries.select("file_id", "file_name", DIGEST_COLUMN)),
        ]
        run_concurrently(
            deliveries.sparkSession,
            *(partial(table.apply, batch_id, df) for table, df in changes),
        )
        validation_results = decoded.verdicts.join(
            new_workbooks.select("file_id", DIGEST_COLUMN), "file_id"
        )
        self.contents.apply(
            batch_id,
            validation_results.select(
                DIGEST_COLUMN, "status", "problem", "sheet_rows"
            ).distinct(),
        )

    def rejected(self) -> DataFrame:
        """Return all rejected files with their rejection reasons."""
        return rejections(
            lookup_join(self.deliveries.read(), self.contents.read(), [DIGEST_COLUMN])
        )

    def summary(self) -> DataFrame:
        """Return the first file ID, delivery count, status and per-sheet row counts for each content hash."""
        delivery_stats = (
            self.deliveries.read()
            .groupBy(DIGEST_COLUMN)
            .agg(
                F.min("file_id").alias("first_file_id"), count("*").alias("deliveries")
            )
        )
        row_counts = (
            coalesce(col("sheet_rows")[i], lit(0)).alias(name)
            for i, name in enumerate(_ROW_COUNT_COLUMNS)
        )
        return delivery_stats.join(self.contents.read(), DIGEST_COLUMN).select(
            DIGEST_COLUMN, "first_file_id", "deliveries", "status", *row_counts
        )


class GrowingWorkbookStore(WorkbookStore):
    """A workbook store with schema evolution: incoming files can add columns and widen their types.

    Values in non-required columns are stored as every supported type, and ``columns`` counts the cell types seen so
    far. A later text value can therefore widen a column to string without rewriting existing rows.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, date_formats: Sequence[str] = ()
    ):
        super().__init__(spark, output_dir, date_formats)
        schema = ", ".join(
            ["part int", "header string", *(f"{name} bigint" for name in CELL_COUNTS)]
        )
        self.columns = MergeTable(
            spark, f"{output_dir}/columns", schema, COLUMN_KEY, add_up_counts
        )

    def _schema(self, sheet: Sheet) -> str:
        required_ddl = super()._schema(sheet._replace(columns=required_columns(sheet)))
        return f"{required_ddl}, others map<string, struct<{_VALUE_FIELDS_DDL}>>"

    def _changes(self, decoded: DecodedWorkbooks) -> list[tuple[MergeTable, DataFrame]]:
        def to_typed_struct(_: Column, cell: Column) -> Column:
            values = (
                typed_cell(cell, "double"),
                typed_cell(cell, "string"),
                stored_flag(cell),
            )
            return struct(
                *(
                    value.alias(name)
                    for value, name in zip(values, _VALUE_FIELD_BY_TYPE.values())
                )
            )

        def build_sheet_rows(sheet_index: int, sheet: Sheet) -> DataFrame:
            required = required_columns(sheet)
            extra_cells = map_filter(
                "cells",
                lambda header, _: ~header.isin([column.header for column in required]),
            )
            extra_values = transform_values(extra_cells, to_typed_struct).alias(
                "others"
            )
            return decoded.table(sheet_index, required, self.date_formats, extra_values)

        sheet_changes = [
            (self.sheets[sheet.table], build_sheet_rows(i, sheet))
            for i, sheet in enumerate(CUSTOMER_SHEETS)
        ]
        return [*sheet_changes, (self.columns, count_cells(decoded, self.date_formats))]

    def layout(self) -> list[Sheet]:
        """Infer each sheet's columns and types from the files loaded so far."""
        return open_layout(column_kinds(self.columns.read()))

    def table(self, sheet: Sheet) -> DataFrame:
        """Read all rows of a sheet returned by ``layout``, with each column as its inferred type."""

        def resolve_column(column: SheetColumn) -> Column:
            if column.required:
                return col(column.name)
            return col("others")[column.header][
                _VALUE_FIELD_BY_TYPE[column.data_type]
            ].alias(column.name)

        return (
            self.sheets[sheet.table]
            .read()
            .select("file_id", "row_no", *map(resolve_column, sheet.columns))
        )

    def other_values(self) -> DataFrame:
        """Unpivot non-required columns to one row per non-null value, stored in the field for its column's type."""

        def build_entry(column: SheetColumn) -> Column:
            fields = [
                (
                    named(column.name)
                    if dtype == column.data_type
                    else lit(None).cast(dtype)
                )
                for dtype in _VALUE_FIELD_BY_TYPE
            ]
            return struct(lit(column.header), *fields).cast(
                f"struct<column_name: string, {_VALUE_FIELDS_DDL}>"
            )

        def unpivot_sheet(sheet: Sheet) -> DataFrame:
            entries = array(
                *(
                    build_entry(column)
                    for column in sheet.columns
                    if not column.required
                )
            )
            exploded = inline(
                entries.cast(f"array<struct<column_name: string, {_VALUE_FIELDS_DDL}>>")
            )
            return self.table(sheet).select(
                "file_id",
                lit(sheet.name).alias("sheet"),
                "row_no",
                CUSTOMER_KEY,
                exploded,
            )

        values = reduce(DataFrame.union, map(unpivot_sheet, self.layout())).dropna(
            how="all", subset=list(_VALUE_FIELD_BY_TYPE.values())
        )
        return values.join(self.deliveries.read(), "file_id").select(
            DIGEST_COLUMN,
            "sheet",
            "row_no",
            "column_name",
            CUSTOMER_KEY,
            *_VALUE_FIELD_BY_TYPE.values(),
        )


def _delivery_and_content_rows(files: DataFrame) -> DataFrame:
    """Emit two metadata rows per file: a delivery row (``delivery`` is the file ID) and a content row (it is null)."""
    return files.select(
        sha2("file_content", 256).alias(DIGEST_COLUMN),
        struct("file_id", "file_name", "path").alias("file"),
    ).withColumn("delivery", explode(array("file.file_id", lit(None))))


def start_workbook_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = 10_000,
    interval: str | None = None,
    store: WorkbookStore | None = None,
) -> StreamJob:
    """Start a job that ingests workbooks from ``input_dir`` into a store under ``output_dir``.

    Files must be fully written before they are moved into ``input_dir``. The state store tracks previously seen content
    hashes, so each batch processes only its own files without scanning history.
    """
    store = store or WorkbookStore(spark, output_dir)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scoped_scratch_folder(spark, "workbooks") as scratch_dir:
            # Evaluate the batch even if it was already committed, so that the state store is updated.
            batch_df = materialize(batch_df.hint("rebalance"), folder=scratch_dir)
            if not store.contents.holds(batch_id):
                empty_files = find_empty_batch_files(
                    batch_df.select("file.path"), f"{output_dir}/_checkpoint", batch_id
                )
                files = batch_df.unionByName(
                    _delivery_and_content_rows(empty_files)
                ).select(DIGEST_COLUMN, "delivery", "file.*")
                deliveries = restore_file_names(
                    files.filter("delivery IS NOT NULL"), input_dir
                )
                store.load(
                    batch_id, deliveries, files.filter("delivery IS NULL"), scratch_dir
                )

    deduped_stream = deduplicate_stream(
        _delivery_and_content_rows(read_file_stream(spark, input_dir, files_per_batch)),
        [DIGEST_COLUMN, "delivery"],
    )
    # A streaming query retains the session settings it was started with.
    with session_settings(spark, SMALL_FILE_SETTINGS | file_listing_settings(spark)):
        return StreamJob(
            [start_stateful(deduped_stream, load_batch, output_dir, interval)],
            store.summary,
        )


def _replay_archive(
    archive: DataFrame, output_dir: str | None, make_store: Callable[..., WorkbookStore]
) -> WorkbookStore:
    spark = archive.sparkSession
    output_dir = resolve_output_folder(spark, output_dir)
    input_dir = make_folder(spark, f"{output_dir}/replay/workbooks")
    store = make_store(spark, output_dir)
    unpack_files(archive, input_dir)
    files_per_batch = min(
        max(1, math.ceil(archive.count() / DEFAULT_BATCHES)), MAX_SMALL_ROWS
    )
    # Keep the settings active until the job ends: the source lists and reads each batch in the caller's session.
    with session_settings(spark, SMALL_FILE_SETTINGS | file_listing_settings(spark)):
        start_workbook_ingest(
            spark, input_dir, output_dir, files_per_batch, store=store
        ).finish()
    return store


def stream_workbook_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the archived workbooks and return an ingestion summary for each distinct workbook."""
    return _replay_archive(
        read_table(spark, data_dir, "workbook_files"), output_dir, WorkbookStore
    ).summary()


def stream_workbook_schema_growth(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the partner workbooks with schema evolution and return the stored values of partner-specific columns."""
    make_store = partial(GrowingWorkbookStore, date_formats=PARTNER_DATE_FORMATS)
    return _replay_archive(
        read_table(spark, data_dir, "partner_workbooks"), output_dir, make_store
    ).other_values()
