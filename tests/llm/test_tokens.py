"""Tests for byte-pair encoding and token counts against the reference tokenizer libraries."""

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from fitloom.llm import chunks, queries
from fitloom.llm.batches import slices_by_bytes
from fitloom.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, merge_bytes
from fitloom.llm.perfect_hash import PerfectHash
from fitloom.llm.token_counts import count_tokens
from fitloom.llm.vocabularies import ChunkEncoder, Tokenizer, WordEncoder
from tests.llm.samples import generate_text
from tests.support.tables import assert_same_rows, get_physical_plan

TRICKY_TEXT = st.text("ab'st1.é à汉😀 \n\t\r\x1c\x85   　", max_size=40)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def read_ranks(path):
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def build_reference_codec(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def load_reference_encoder(path):
    if path.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = tokenizers.Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@given(
    st.sets(st.binary(max_size=6), min_size=1, max_size=200),
    st.lists(st.binary(min_size=7, max_size=9)),
)
def test_perfect_hash_finds_only_known_keys(keys, unknown_keys):
    table = PerfectHash.of([*keys])
    assert len(table.key_in_slot) == len(keys)
    assert table.find([*keys, *unknown_keys]).tolist() == [
        *range(len(keys)),
        *[-1] * len(unknown_keys),
    ]


@given(
    st.text("abc", min_size=1, max_size=30),
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True),
)
def test_heap_merge_matches_naive_lowest_rank_merge(word, merges):
    ranks = {
        token.encode(): rank for rank, token in enumerate([*merges, "a", "b", "c"])
    }
    parts = [letter.encode() for letter in word]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert merge_bytes(word.encode(), ranks) == [ranks[part] for part in parts]


@settings(deadline=None, max_examples=300)
@given(st.lists(TRICKY_TEXT, min_size=1, max_size=4))
def test_chunking_preserves_pre_tokens(texts):
    text_chunks, offsets = chunks.cut_at_word_ends(pa.array(texts, pa.binary()))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        actual = [
            match
            for part in text_chunks[start:end].to_pylist()
            for match in regex.findall(SPLIT_PATTERN, part.decode())
        ]
        assert actual == regex.findall(SPLIT_PATTERN, text)


def test_full_cache_returns_correct_results_and_reuses_cached_chunks(monkeypatch):
    monkeypatch.setattr(chunks, "CACHED_CHUNKS", 2)
    computed = []
    cache = chunks.ChunkCache(
        lambda misses: computed.extend(misses.to_pylist()) or misses
    )
    for batch in ([b"a", b"b", b"a", b"c"], [b"c", b"b", b"d"]):
        assert cache(pa.array(batch)).to_pylist() == batch
    assert computed == [b"a", b"b", b"c", b"c", b"d"]


def test_batches_are_balanced_by_bytes():
    strings = pa.array([b"skipped", b"aaa", b"bb", b"", b"c" * 9, b"d", b"e"])[1:]
    assert [*slices_by_bytes(strings, 5)] == [slice(0, 3), slice(3, 4), slice(4, 6)]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(
    spark, documents, rows, tokenizer_dir, name
):
    codec = BytePairCodec.from_file(spark, name)
    reference = build_reference_codec(read_ranks(tokenizer_dir / name))
    encoded_df = documents(rows).select("text", codec.encode("text").alias("ids"))
    expected = [
        {
            "text": text,
            "ids": packed(reference.encode_ordinary(text or "")),
            "decoded": (text or "").encode(),
        }
        for _, text in rows
    ]
    assert_same_rows(encoded_df.withColumn("decoded", codec.decode("ids")), expected)


def test_codec_handles_unknown_ids_and_invalid_utf8(spark, table):
    codec = BytePairCodec(spark, {bytes([byte]): byte for byte in range(256)})
    ids_df = table("ids binary", [(packed([104, 4_000_000_000, 105]),), (None,)])
    assert sorted(row[0] for row in ids_df.select(codec.decode("ids")).collect()) == [
        b"",
        b"hi",
    ]
    decoded_df = table("text binary", [(b"a\xffb",)]).select(
        codec.decode(codec.encode(col("text").cast("string")))
    )
    assert decoded_df.first()[0] == "a�b".encode()
    with pytest.raises(ValueError, match="single byte"):
        BytePairCodec(spark, {b"a": 0})


def test_round_trip_report_encodes_once(spark, corpus_dir, corpus, tokenizer_dir):
    reference = build_reference_codec(read_ranks(tokenizer_dir / queries.RANKS_FILE))
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids := reference.encode_ordinary(text)),
            "ids_sha256": hashlib.sha256(packed(ids)).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in corpus
    ]
    report = queries.byte_pair_round_trip(spark, corpus_dir)
    assert get_physical_plan(report).count("over_texts(") == 2
    assert_same_rows(report, expected)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_token_counts_match_reference_on_unsplit_texts(
    spark, documents, rows, tokenizer_dir, name
):
    encode = load_reference_encoder(tokenizer_dir / name)
    counts_df = documents(rows).select(
        "text", count_tokens("text", Tokenizer(spark, name)).alias("n")
    )
    assert_same_rows(
        counts_df, [{"text": text, "n": len(encode(text or ""))} for _, text in rows]
    )


@pytest.mark.parametrize(
    ("name", "kind"),
    [("byte_bpe_50k.json", WordEncoder), ("piece_bpe_32k.model", ChunkEncoder)],
)
def test_long_texts_are_split(spark, name, kind):
    encoder = Tokenizer(spark, name).load()
    text_chunks, _ = encoder.cut(pa.array([generate_text(1, 20_000)], pa.binary()))
    assert isinstance(encoder, kind) and max(map(len, text_chunks.to_pylist())) < 20_000


def test_batch_encoding_matches_per_chunk_encoding(spark, tokenizer_dir):
    encoder = Tokenizer(spark, "byte_bpe_50k.json").load()
    encode = load_reference_encoder(tokenizer_dir / "byte_bpe_50k.json")

    @settings(deadline=None)
    @given(st.lists(TRICKY_TEXT.filter(len), max_size=8))
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(texts, pa.binary())).to_pylist() == [
            packed(encode(text)) for text in texts
        ]

    assert_matches_reference()


def test_token_count_report(spark, corpus_dir, corpus, tokenizer_dir):
    encode = load_reference_encoder(tokenizer_dir / queries.TOKENIZER_FILE)
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": (n := len(encode(text))),
            "over_limit": n > 1024,
        }
        for doc_id, text in corpus
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)
