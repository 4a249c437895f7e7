"""Tests for the corpus pipeline with injected data quality issues. The name and email address are synthetic."""

import numpy as np
import pytest
import tokenizers

import corpus_pipeline
from fitloom.llm.tables import DOCUMENTS
from fitloom.plans.lineage import materialise_to_parquet
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support.tables import assert_same_rows, collect_rows


def test_pipeline_applies_every_stage(spark, table, tokenizer_dir, tmp_path):
    clean = {n: generate_text(n, 900) for n in range(10, 20)}
    passage = generate_text(30, 60)
    clean[10] += f"({passage})"
    dirty = {
        1: "1234 5678 !!!",
        2: None,
        20: clean[11],
        21: clean[12] + " end",
        22: f"{generate_text(31, 200)}[{passage}]{generate_text(32, 200)}",
        23: f"{generate_text(33, 100)}{' ka' * 12} Ann ann@mail.example {'lo ' * 12}{generate_text(34, 100)}",
    }
    rows = [
        (doc_id, text, "xx" if doc_id < 20 else None, "web", 0)
        for doc_id, text in (clean | dirty).items()
    ]
    table(DOCUMENTS.ddl, rows).write.parquet(DOCUMENTS.path(tmp_path))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").toPandas()
    tokenizer = tokenizers.Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    texts = {
        doc_id: tokenizer.decode(np.frombuffer(b"".join(ids), "<u4")[:-1])
        for doc_id, ids in pieces.groupby("doc_id")["token_ids"]
    }
    scrubbed = {22: dirty[22].replace(passage, "")}
    other_texts = (clean | scrubbed).values()
    prefix, suffix = (
        brute_force.remove_unique_words(part, other_texts)
        for part in dirty[23].split("Ann ann@mail.example")
    )
    scrubbed[23] = f"{prefix}* [EMAIL]{suffix}"
    assert texts == clean | scrubbed


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_stages_preserve_documents_schema(spark, documents, rows):
    docs = documents(rows).selectExpr(
        "*", "'xx' AS lang", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialise_to_parquet(stage(spark, docs, ""), name)
        assert dict(docs.dtypes) == DOCUMENTS.columns
        assert all(row["n_chars"] == len(row["text"]) for row in collect_rows(docs))
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed_df.where("start = 0").count() == docs.count() >= len(rows) // 3


def test_language_filter_keeps_all_documents_in_unlabelled_corpus(spark, table):
    docs = table(
        DOCUMENTS.ddl, [(1, "text", None, None, 4), (2, None, None, None, None)]
    )
    assert_same_rows(corpus_pipeline.keep_identified(spark, docs, ""), docs)
