import csv
import io
import re
from datetime import datetime

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.functions.missing import MISSING_TOKENS
from holdfast.plans import extracts
from holdfast.runtime.limits import create_small_dataframe
from holdfast.runtime.session import session_settings
from holdfast.sources.csv_tables import read_csv, write_csv
from holdfast.sources.extracts import (
    CUSTOMER_EXTRACT,
    infer_extract_schemas,
    scan_extracts,
)
from tests.helpers import assert_rows_equal, read_csv_rows, read_pandas_table


def create_files_df(spark, *contents):
    return create_small_dataframe(
        spark,
        [(file_id, "name", text) for file_id, text in enumerate(contents)],
        "file_id bigint, file_name string, file_content string",
    )


def parse_reference_value(text: str | None, data_type: str):
    if text is None or text in MISSING_TOKENS:
        return None
    parsers = {
        "string": (".*", str),
        "bigint": (r"[+-]?\d+", int),
        "int": (r"[+-]?\d+", int),
        "double": (r"[-+.\deE]+", float),
        "boolean": ("true|false", lambda value: value.lower() == "true"),
        "timestamp_ntz": (r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?", datetime.fromisoformat),
    }
    pattern, parser = parsers[data_type]
    try:
        return parser(text) if re.fullmatch(pattern, text, re.S | re.I) else None
    except ValueError:
        return None


def read_reference_files(data_dir: str):
    """Parse each extract with csv.reader and yield (file ID, header, records by number), skipping records with extra fields."""
    for file in read_pandas_table(data_dir, "csv_extracts").itertuples():
        reader = csv.reader(
            io.StringIO(
                file.file_content.removeprefix("\N{BYTE ORDER MARK}"), newline=""
            )
        )
        header, *records = [row for row in reader if row] or [[]]
        yield file.file_id, header, {
            record_no: dict(zip(header, row))
            for record_no, row in enumerate(records, 1)
            if len(row) <= len(header)
        }


def scan_reference_rows(data_dir: str) -> list[tuple]:
    return [
        (
            file_id,
            record_no,
            *(
                parse_reference_value(record.get(column.header), column.data_type)
                for column in CUSTOMER_EXTRACT
            ),
        )
        for file_id, header, records in read_reference_files(data_dir)
        if "Churn" in header
        for record_no, record in records.items()
    ]


def test_csv_scan_matches_python_csv_reader(spark, small_dir):
    assert_rows_equal(
        extracts.csv_scan(spark, small_dir), scan_reference_rows(small_dir)
    )


def test_schema_inference_selects_narrowest_types(spark, small_dir):
    expected = []
    for file_id, header, records in read_reference_files(small_dir):
        for column_no, name in enumerate(header, 1):
            non_null_values = [
                record[name]
                for record in records.values()
                if parse_reference_value(record.get(name), "string") is not None
            ]
            compatible_types = (
                data_type
                for data_type in ("bigint", "double", "boolean", "string")
                if all(
                    parse_reference_value(text, data_type) is not None
                    for text in non_null_values
                )
            )
            expected.append(
                (
                    file_id,
                    column_no,
                    name,
                    len(non_null_values),
                    len(records) - len(non_null_values),
                    next(compatible_types) if non_null_values else None,
                )
            )
    assert_rows_equal(
        extracts.csv_schema_inference(spark, small_dir).drop("column_role"), expected
    )


def test_csv_prepare_job_matches_pandas(spark, small_dir, out):
    reference_pdf = pd.DataFrame(
        scan_reference_rows(small_dir),
        columns=["file_id", "record_no", *(column.name for column in CUSTOMER_EXTRACT)],
    )
    reference_pdf["days_since_last_login"] = (
        datetime(2025, 1, 15) - reference_pdf["last_login_date"]
    ).dt.days
    numeric_pdf = reference_pdf[
        ["age", "account_balance", "login_frequency", "days_since_last_login"]
    ]
    categorical_pdf = reference_pdf[["gender", "income_level", "occupation"]]
    numeric_pdf, one_hot_pdf = numeric_pdf.fillna(numeric_pdf.mean()), pd.get_dummies(
        categorical_pdf.fillna(categorical_pdf.mode().iloc[0])
    )

    expected = [
        (
            *record_key,
            *values,
            list(one_hot_pdf.columns[flags]),
            4 + one_hot_pdf.shape[1],
        )
        for record_key, values, flags in zip(
            reference_pdf.values[:, :2], numeric_pdf.values.tolist(), one_hot_pdf.values
        )
    ]
    assert_rows_equal(
        extracts.csv_prepare_job(spark, small_dir, out).drop("churn"), expected
    )
    header, *records = read_csv_rows(f"{out}/prepared")
    assert header == [*numeric_pdf.columns, *one_hot_pdf.columns, "churn"]
    assert (
        pd.DataFrame(records).iloc[:, 4:-1].astype(float).sum().tolist()
        == one_hot_pdf.sum().tolist()
    )
    assert read_csv_rows(f"{out}/shapes")[1:] == [
        ["before", str(len(reference_pdf)), "10"],
        ["after", str(len(reference_pdf)), str(len(header))],
    ]


def test_rejects_invalid_files_and_quarantines_malformed_records(spark, tmp_path, out):
    # These inputs are intentionally malformed.
    contents = {
        "id-1__mixed.csv": (
            '\N{BYTE ORDER MARK}"Churn",Other,Occupation\r\n'
            '1,x,"a,\r\n\r\n""b""\\"\n\r\n0,,a,\n"NA"\n \n1.0,,5" nail\rs'
        ),
        "id-2__unlabelled.csv": "Age,churn\n1,1\n",
        "id-3__empty.csv": "",
        "id-4__header.csv": "Churn",
    }
    (tmp_path / "in").mkdir()
    for name, text in contents.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    records_df = extracts.scan_folder(spark, str(tmp_path / "in"), out).select(
        "record_no", "churn", "occupation", "age"
    )
    assert_rows_equal(
        records_df,
        [
            (1, 1, 'a,\r\n\r\n"b"\\', None),
            (3, None, None, None),
            (4, None, None, None),
            (5, None, '5" nail\rs', None),
        ],
    )
    assert read_csv_rows(f"{out}/quarantine")[1:] == [["1", "2", "0,,a,"]]
    assert sorted(read_csv_rows(f"{out}/rejected_files")[1:]) == [
        ["2", "unlabelled.csv", "no Churn column"],
        ["3", "empty.csv", "empty file"],
    ]


def test_infers_column_roles_by_name_then_type(spark):
    files_df = create_files_df(
        spark,
        "CustomerID,Churn,LastLoginDate,A,B,C,D,E\nx,1,,1,1,true,,1\n2,0,,2.5,two,FALSE,NA\n1,,,,,,,,9",
        "",
        "A",
    )
    assert_rows_equal(
        infer_extract_schemas(files_df).drop("column_no", "present_count"),
        [
            (0, "CustomerID", 0, "string", "key"),
            (0, "Churn", 0, "bigint", "label"),
            (0, "LastLoginDate", 2, None, "date"),
            (0, "A", 0, "double", "numeric"),
            (0, "B", 0, "string", "categorical"),
            (0, "C", 0, "boolean", "dropped"),
            (0, "D", 2, None, "dropped"),
            (0, "E", 1, "bigint", "numeric"),
            (2, "A", 0, None, "dropped"),
        ],
    )


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text('a ,"\\\r\n\N{GRINNING FACE}', max_size=6), min_size=100, max_size=200
    )
)
def test_scan_round_trips_python_csv_writer_output(spark, texts):
    texts = [*texts, '"a",\n' * 50_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [("Gender", "Churn", "Occupation"), *((text, 1, text) for text in texts)]
    )
    records_df = scan_extracts(create_files_df(spark, buffer.getvalue())).select(
        "record_no", "gender", "occupation"
    )
    assert_rows_equal(
        records_df,
        [
            (record_no, text or None, text or None)
            for record_no, text in enumerate(texts, 1)
        ],
    )


def test_write_csv_overwrites_and_allows_headers_differing_only_in_case(spark, out):
    df = create_small_dataframe(
        spark, [(1, "007", None), (None, None, None)], "a bigint, b string, c string"
    )
    write_csv(df.union(df), out)
    write_csv(df, out, header=["gender_F", "gender_f", 'a.b, "c"\n'])
    assert read_csv_rows(out)[0] == ["gender_F", "gender_f", 'a.b, "c"\n']
    assert read_csv(spark, out).dtypes == [
        ("gender_F", "bigint"),
        ("gender_f~2", "string"),
        ('a.b, "c"\n', "string"),
    ]
    assert_rows_equal(read_csv(spark, out), df.collect())


def test_schema_inference_for_external_csv_ignores_missing_tokens(spark, tmp_path):
    (tmp_path / "table.csv").write_bytes(
        b"n,x,flag,word,none\r\n1,nan,True,a,\r\nNA,2.5,null,3,None\r\n"
    )
    df = read_csv(spark, str(tmp_path / "table.csv"))
    assert [data_type for _, data_type in df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "double",
    ]
    assert_rows_equal(df, [(1, None, True, "a", None), (None, 2.5, None, "3", None)])


def test_read_csv_fails_on_mismatched_header_order(spark, tmp_path):
    for name, text in {
        "a.csv": "Age,Churn,x,X\n55,0,1,2\n",
        "b.csv": "Age,Churn,x,X\r\n31,1,3,4\r\n",
    }.items():
        (tmp_path / name).write_bytes(text.encode())
    assert_rows_equal(
        read_csv(spark, str(tmp_path)).select("X~2", "Age"), [(2, 55), (4, 31)]
    )
    (tmp_path / "c.csv").write_text("Churn,Age,x,X\n0,55,5,6\n")
    with pytest.raises(Exception, match="c.csv"):
        read_csv(spark, str(tmp_path)).collect()


def test_csv_without_multiline_fields_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "large.csv").write_text(
        "n,word\n" + "".join(f'{i},"a,b"\n' for i in range(5000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        df = read_csv(spark, str(tmp_path), line_breaks=False)
        assert df.selectExpr("spark_partition_id()").distinct().count() > 4
        assert_rows_equal(df, [(i, "a,b") for i in range(5000)])


def test_rejected_file_is_reported_with_original_name(spark, tmp_path, out):
    file_name = "Zürich (north)/100% " + "größer" * 100 + ".csv"
    archive_df = create_files_df(spark, "Age\n1\n", "Churn\n1\n").replace(
        "name", file_name
    )
    archive_df.write.parquet(str(tmp_path / "csv_extracts.parquet"))
    assert extracts.csv_scan(spark, str(tmp_path), out).count() == 1
    assert read_csv_rows(f"{out}/rejected_files")[1:] == [
        ["0", file_name, "no Churn column"]
    ]
