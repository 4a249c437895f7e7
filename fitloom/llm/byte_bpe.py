"""Byte-level byte-pair encoding (BPE) from a table of merge ranks, with a two-tier lookup.

Pre-tokens that are already in the vocabulary are resolved with a minimal perfect hash. All others are split into a
linked list of bytes, and a min-heap selects the next adjacent pair to merge.
"""

import base64
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8

from fitloom.llm.batches import (
    to_binary_array,
    flat,
    concat_by_offsets,
    lengths_to_offsets,
    apply_text_udf,
)
from fitloom.llm.chunks import ChunkCache, cut_at_word_ends
from fitloom.llm.perfect_hash import PerfectHash
from fitloom.llm.tables import as_column
from fitloom.llm.vocabularies import TOKEN_ID_DTYPE, pack_ids, read_tokenizer_file

# Pre-tokenization pattern used by the public byte-level vocabularies. No match crosses the end of a word.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    """BPE encoder and decoder for columns. `ranks` must include all 256 single bytes. There are no special tokens."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self._ranks = spark.sparkContext.broadcast(dict(ranks))
        self._whole_tokens = spark.sparkContext.broadcast(
            tuple(PerfectHash.of([*ranks]))
        )

    @classmethod
    def from_file(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> "BytePairCodec":
        """Load a codec from a `.tiktoken` file with one Base64-encoded token and its rank per line."""
        fields = read_tokenizer_file(name, folder).split()
        return cls(
            spark,
            {
                base64.b64decode(token): int(rank)
                for token, rank in zip(fields[::2], fields[1::2])
            },
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, packed as little-endian unsigned 32-bit integers.

        Null or empty text produces no tokens. Invalid UTF-8 is encoded as U+FFFD.
        """
        return apply_text_udf(
            make_valid_utf8(as_column(text)), self._start_encoding, "binary"
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode packed token ids to bytes. Null input and out-of-vocabulary ids decode to empty bytes."""
        return apply_text_udf(token_ids, self._start_decoding, "binary")

    def _start_encoding(self) -> Callable[[pa.Array], pa.Array]:
        ranks = self._ranks.value
        vocab_index = PerfectHash(*self._whole_tokens.value)
        rank_by_position = np.fromiter(ranks.values(), TOKEN_ID_DTYPE)
        pre_tokenize = regex.compile(SPLIT_PATTERN).findall

        def encode_chunks(chunks: pa.Array) -> pa.Array:
            matches = [*map(pre_tokenize, chunks.cast(pa.string()).to_pylist())]
            dict_encoded = pa.array(
                [*chain.from_iterable(matches)], pa.binary()
            ).dictionary_encode()
            pre_tokens = dict_encoded.dictionary.to_pylist()
            positions = vocab_index.find(pre_tokens)
            needs_merge = positions < 0
            merged_ids = pack_ids(
                [
                    merge_bytes(pre_tokens[row], ranks)
                    for row in np.flatnonzero(needs_merge).tolist()
                ]
            )
            ids = pc.replace_with_mask(
                to_binary_array(
                    rank_by_position[positions], np.arange(len(positions) + 1)
                ),
                needs_merge,
                merged_ids,
            )
            return concat_by_offsets(
                ids.take(dict_encoded.indices), lengths_to_offsets([*map(len, matches)])
            )

        encode_cached = ChunkCache(encode_chunks)

        def encode(texts: pa.Array) -> pa.Array:
            chunks, offsets = cut_at_word_ends(texts)
            return concat_by_offsets(encode_cached(chunks), offsets)

        return encode

    def _start_decoding(self) -> Callable[[pa.Array], pa.Array]:
        token_by_rank = {rank: token for token, rank in self._ranks.value.items()}
        unknown_id = max(token_by_rank) + 1
        tokens = pa.array(
            [token_by_rank.get(rank, b"") for rank in range(unknown_id + 1)],
            pa.binary(),
        )

        def decode(token_ids: pa.Array) -> pa.Array:
            data, offsets = flat(token_ids)
            return concat_by_offsets(
                tokens.take(np.minimum(data.view(TOKEN_ID_DTYPE), unknown_id)),
                offsets // TOKEN_ID_DTYPE.itemsize,
            )

        return decode


def merge_bytes(pre_token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply all BPE merges to a pre-token and return its token ids, in O(n log n) time.

    The lowest-ranked adjacent pair is merged first, with ties broken left to right. Parts form a doubly linked list
    indexed by start offset. A heap entry is stale once its two parts no longer span exactly its byte range.
    """
    size, get_rank = len(pre_token), ranks.get
    next_start = [*range(1, size + 1), -1]
    prev_start = [*range(-1, size)]
    heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pre_token[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        right_start = next_start[start]
        if next_start[right_start] != end:
            continue
        next_start[start], next_start[right_start], prev_start[end] = end, size, start
        if start and (rank := get_rank(pre_token[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(pre_token[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pre_token[start : next_start[start]]])
        start = next_start[start]
    return ids
