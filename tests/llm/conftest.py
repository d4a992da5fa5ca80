import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of the vocabulary files", pytrace=False
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def sample_texts(tiny_dir) -> dict[int, str]:
    rows = pq.read_table(f"{tiny_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}
