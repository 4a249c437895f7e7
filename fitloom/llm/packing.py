"""Pack tokenized documents into training sequences using sum-of-squares bin packing (Csirik et al., 2006)."""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from fitloom.functions.arrow import arrow_schema
from fitloom.llm.batches import BATCH_BYTES, flat, concat_by_offsets, slices_by_bytes
from fitloom.llm.chunks import ChunkCache
from fitloom.llm.tables import as_column, to_utf8_bytes
from fitloom.llm.vocabularies import TOKEN_ID_DTYPE, Tokenizer

PACKED_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
OPEN_TOKENS = 8 * 2**20
_SEQUENCES_PER_TASK = 2**33


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first `length` tokens and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """Online bin packer that places each piece to minimise the sum of squared open-window counts per fill level.

    This keeps a few windows open at many fill levels, so most pieces find an exact fit.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_open = 0
        self.level_counts = np.zeros(capacity + 1, np.int64)
        self._windows: list[list[Window]] = [[] for _ in range(capacity)]

    def add(self, piece: Piece) -> Iterator[Window]:
        """Add a document and yield any completed windows. Long documents split into full windows and a remainder."""
        while len(piece.ids) >= self.capacity:
            full_piece, piece = piece.split(self.capacity)
            yield [full_piece]
        if size := len(piece.ids):
            level = self.best_level(size)
            window = [*self._take(level), piece._replace(ids=piece.ids.copy())]
            if level + size == self.capacity:
                yield window
            else:
                self._put(window, level + size)

    def best_level(self, size: int) -> int:
        """Return the best fill level for adding `size` tokens, or 0 for a new window. Ties go to the highest level."""
        source_counts = self.level_counts[: self.capacity - size + 1]
        target_counts = self.level_counts[size:]
        removal_cost = np.where(source_counts > 0, 1 - 2 * source_counts, np.inf)
        insertion_cost = 1 + 2 * target_counts
        removal_cost[0] = insertion_cost[-1] = 0
        return (
            self.capacity - size - int((removal_cost + insertion_cost)[::-1].argmin())
        )

    def close_fullest(self, top_up: bool) -> Window:
        """Close and return the fullest window. With `top_up`, first fill it with tokens from the emptiest windows."""
        level = int(np.flatnonzero(self.level_counts)[-1])
        window = self._take(level)
        free_space = self.capacity - level
        while top_up and free_space and self.n_open:
            source_level = int(np.flatnonzero(self.level_counts)[0])
            *source_pieces, last_piece = self._take(source_level)
            moved_piece, remainder = last_piece.split(free_space)
            window.append(moved_piece)
            free_space -= len(moved_piece.ids)
            if source_level > len(moved_piece.ids):
                self._put(
                    (
                        [*source_pieces, remainder]
                        if len(remainder.ids)
                        else source_pieces
                    ),
                    source_level - len(moved_piece.ids),
                )
        return window

    def _take(self, level: int) -> Window:
        if level == 0:
            return []
        self.level_counts[level] -= 1
        self.n_open -= 1
        return self._windows[level].pop()

    def _put(self, window: Window, level: int) -> None:
        self.level_counts[level] += 1
        self.n_open += 1
        self._windows[level].append(window)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    eos_token_id: int,
    top_up: bool = True,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each row, append `eos_token_id`, and pack the result into sequences of at most `capacity` tokens.

    The output follows `PACKED_PIECE_SCHEMA`. Each token belongs to exactly one piece, and a sequence's pieces are
    contiguous from `offset` 0. A null or empty text produces only `eos_token_id`. Rows are not deduplicated.

    Each task packs its own partition in document id order, so there is no shuffle and retries are deterministic.
    Windows still open at the end, or over the `OPEN_TOKENS` limit, are closed fullest first. With `top_up`, they are
    filled from other open windows, leaving one short sequence per task; without it, a document that fits in one
    sequence is never split.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    schema = arrow_schema(PACKED_PIECE_SCHEMA)
    max_open_windows = max(2, OPEN_TOKENS // capacity)

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Window]]:
        packer = SumOfSquaresPacker(capacity)
        for documents in _tokenize_batches(batches, tokenizer, eos_token_id):
            closed_windows = []
            for document in documents:
                closed_windows += packer.add(document)
                if packer.n_open > max_open_windows:
                    closed_windows.append(packer.close_fullest(top_up))
            yield closed_windows
        yield [packer.close_fullest(top_up) for _ in iter(lambda: packer.n_open, 0)]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_TASK)
        for closed_windows in filter(None, generate_windows(batches)):
            rows = [
                row
                for window in closed_windows
                for row in _rows(window, next(sequence_ids))
            ]
            yield pa.record_batch([*map(list, zip(*rows))], schema=schema)

    texts = docs.select(
        as_column(doc_id).cast("bigint").alias("id"),
        to_utf8_bytes(make_valid_utf8(as_column(text))).alias("text"),
    )
    return texts.sortWithinPartitions("id", "text").mapInArrow(
        pack_partition, PACKED_PIECE_SCHEMA
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer, eos_token_id: int
) -> Iterator[list[Piece]]:
    encoder = tokenizer.load()
    encode_cached = ChunkCache(encoder.encode)
    eos_suffix = np.array([eos_token_id], TOKEN_ID_DTYPE)
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], BATCH_BYTES):
            chunks, chunk_offsets = encoder.cut(batch["text"][row_slice])
            data, byte_offsets = flat(
                concat_by_offsets(encode_cached(chunks), chunk_offsets)
            )
            token_arrays = np.split(
                data.view(TOKEN_ID_DTYPE), byte_offsets[1:-1] // TOKEN_ID_DTYPE.itemsize
            )
            yield [
                Piece(
                    doc_id,
                    len(token_ids) + 1,
                    0,
                    np.concatenate([token_ids, eos_suffix]),
                )
                for doc_id, token_ids in zip(
                    batch["id"][row_slice].to_pylist(), token_arrays
                )
            ]


def _rows(window: Window, sequence_id: int) -> Iterator[tuple]:
    offset = 0
    for piece in window:
        yield piece.doc_id, piece.start, len(
            piece.ids
        ), piece.ids.tobytes(), piece.doc_tokens, sequence_id, offset
        offset += len(piece.ids)
