"""Tokenizer file loading, and adapters that give the tokenizer libraries a common Arrow interface.

Token ids are serialised as `binary` in little-endian uint32 format, the layout that training data loaders expect.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from fitloom.llm.batches import (
    to_binary_array,
    flat,
    lengths_to_offsets,
    slices_by_bytes,
)
from fitloom.llm.chunks import cut_at_word_ends

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_FILE_BYTES = 64 * 2**20
CHUNK_CHARS = 8_192
_RUN_BYTES = 1_024
_SINGLE_SPACE_PATTERN = re.compile(r"(?<=\w) (?=\w)")

EncodeBatch = Callable[[list[str]], list[list[int]]]


def read_tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Read a tokenizer file, checking that it is small enough to broadcast. `folder` defaults to `$TOKENIZER_DIR`."""
    path = Path(folder or os.environ.get(TOKENIZER_DIR_ENV_VAR, "."), name)
    if path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} has more than {MAX_FILE_BYTES} bytes, which is too large for a vocabulary"
        )
    return path.read_bytes()


def pack_ids(id_lists: list[list[int]]) -> pa.Array:
    """Pack lists of token ids into an Arrow binary array."""
    return to_binary_array(
        np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE),
        lengths_to_offsets([*map(len, id_lists)]),
    )


class ChunkEncoder:
    """Encoder that works with any tokenizer.

    Only long texts are split, and only at spaces where a trial encoding shows that the tokens are unchanged.
    """

    def __init__(self, encode_batch: EncodeBatch):
        self._encode_batch = encode_batch

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of chunks, and return it with the offsets delimiting each text's chunks."""
        chunks_by_text = [
            [*self._pieces(text)] for text in texts.cast(pa.string()).to_pylist()
        ]
        return pa.array(
            chain.from_iterable(chunks_by_text), pa.binary()
        ), lengths_to_offsets([*map(len, chunks_by_text)])

    def encode(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk."""
        return pack_ids(self._encode_batch(chunks.cast(pa.string()).to_pylist()))

    def _pieces(self, text: str) -> Iterator[str]:
        start, search_from = 0, CHUNK_CHARS
        while space := _SINGLE_SPACE_PATTERN.search(text, search_from):
            before = text[max(start, space.start() - 64) : space.start()]
            after = text[space.end() : space.end() + 64]
            joined_ids, left_ids, right_ids = self._encode_batch(
                [f"{before} {after}", before, after]
            )
            if joined_ids == left_ids + right_ids:
                yield text[start : space.start()]
                start = space.end()
            search_from = space.end() + CHUNK_CHARS
        yield text[start:]


class WordEncoder:
    """Encoder for byte-level tokenizers whose tokens never cross the end of a word, so each word can be a chunk."""

    cut = staticmethod(cut_at_word_ends)

    def __init__(self, encode_batch: EncodeBatch, token_byte_lengths: np.ndarray):
        self._encode_batch = encode_batch
        self._token_bytes = token_byte_lengths

    def encode(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk.

        Per-call overhead is comparable to encoding a word, so chunks that meet at a word end are concatenated.
        Token byte lengths are then used to map the tokens back to their chunks.
        """
        data, chunk_offsets = flat(chunks)
        word_ends = flat(
            cut_at_word_ends(to_binary_array(data, chunk_offsets[[0, -1]]))[0]
        )[1]
        slice_offsets = chunk_offsets[
            [row_slice.start for row_slice in slices_by_bytes(chunks, _RUN_BYTES)]
            + [-1]
        ]
        merged_chunks = to_binary_array(
            data,
            np.union1d(
                np.setdiff1d(chunk_offsets, word_ends, assume_unique=True),
                slice_offsets,
            ),
        )
        ids = np.fromiter(
            chain.from_iterable(
                self._encode_batch(merged_chunks.cast(pa.string()).to_pylist())
            ),
            TOKEN_ID_DTYPE,
        )
        return to_binary_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), chunk_offsets),
        )


class Tokenizer:
    """A Hugging Face tokenizers `.json` file or a SentencePiece `.model` file, broadcast to the executors.

    Texts are encoded without BOS, EOS or padding tokens and are never truncated. Special token strings that appear
    in a text follow the library's default behaviour.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None):
        self._suffix = Path(name).suffix
        if self._suffix not in (".json", ".model"):
            raise ValueError(f"{name} is neither a .json nor a .model file")
        self._content: Broadcast = spark.sparkContext.broadcast(
            read_tokenizer_file(name, folder)
        )

    def load(self) -> ChunkEncoder | WordEncoder:
        """Create a single-threaded encoder for one task."""
        if self._suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self._content.value
            )
            return ChunkEncoder(lambda texts: processor.encode(texts, num_threads=1))
        return _json_encoder(self._content.value)


def _json_encoder(content: bytes) -> ChunkEncoder | WordEncoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    config = json.loads(content)
    if not _is_plain_byte_level(config):
        return ChunkEncoder(encode_batch)
    lengths_by_id = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths_by_id |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    token_byte_lengths = np.zeros(max(lengths_by_id) + 1, np.int64)
    token_byte_lengths[[*lengths_by_id]] = [*lengths_by_id.values()]
    return WordEncoder(encode_batch, token_byte_lengths)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and [
            pre_tokenizer.get(key) for key in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and model.get("type") == "BPE"
        and not any(
            model.get(key)
            for key in ("continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            symbol in model["vocab"]
            for symbol in tokenizers.pre_tokenizers.ByteLevel.alphabet()
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )
