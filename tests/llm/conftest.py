"""Fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, CLASHING_COLUMNS


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the documents in `corpus_dir` as (doc_id, text) pairs."""
    documents = pq.read_table(f"{corpus_dir}/documents.parquet")
    return [*zip(documents["doc_id"].to_pylist(), documents["text"].to_pylist())]


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def documents(table):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs.

    Extra columns reuse the operators' column names to expose name collisions.
    """

    def build_documents(rows):
        clashing_exprs = (f"'extra' AS `{name}`" for name in CLASHING_COLUMNS)
        return table("doc_id bigint, text string", rows).selectExpr(
            "*", *clashing_exprs
        )

    return build_documents


@pytest.fixture(params=["awkward", "none"])
def rows(request):
    return EDGE_CASE_ROWS if request.param == "awkward" else []
