"""An exact unigram language model with additive smoothing, for vocabularies of any size.

Texts are ASCII-lowercased and split on ASCII whitespace, and an empty string is appended as the end-of-text token.
Frequent words are looked up in a size-limited broadcast. Only the remaining words are joined with the full vocabulary.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from fitloom.functions.arrow import to_lists
from fitloom.llm.batches import BATCH_BYTES, slices_by_bytes
from fitloom.llm.tables import to_utf8_bytes
from fitloom.plans.lineage import materialise_to_parquet

SMOOTHING = 0.1
MAX_FREQUENT_WORDS = 300_000
MAX_FREQUENT_WORD_BYTES = 32
TOKEN_STATS_TYPE = "struct<n_tokens: bigint, log_counts: double, others: array<binary>>"


class WordCounts:
    """Token frequencies for the `text` column of `docs`, stored in the `counts` DataFrame as `word` and `n`."""

    def __init__(
        self,
        docs: DataFrame,
        text: Column | str = "text",
        frequent_words: int = MAX_FREQUENT_WORDS,
    ):
        partial_counts = docs.select(to_utf8_bytes(text).alias("text")).mapInArrow(
            _count_words, "word binary, n bigint"
        )
        self.counts = materialise_to_parquet(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
        )
        self.n_tokens, self.n_distinct = self.counts.selectExpr(
            "coalesce(sum(n), 0)", "count(*)"
        ).first()
        frequent = most_frequent(
            self.counts.filter(length("word") <= MAX_FREQUENT_WORD_BYTES),
            frequent_words,
        )
        self._frequent = docs.sparkSession.sparkContext.broadcast(
            frequent.toArrow().combine_chunks()
        )

    def tally_function(self) -> Callable[[pa.Array], pa.Array]:
        """Return an Arrow function that maps texts to `TOKEN_STATS_TYPE` structs.

        It sums the smoothed log counts of the frequent words and lists the remaining words in `others`.
        """
        return partial(_compute_token_stats, self._frequent)

    def settle(self, token_stats: DataFrame) -> DataFrame:
        """Replace `tally` with `n_tokens`, `n_known`, `train_tokens` and the log10 probability `base_score`."""
        indexed_stats = materialise_to_parquet(
            token_stats.withColumn("row_no", monotonically_increasing_id()), "tallies"
        )
        rare_word_stats = (
            indexed_stats.select("row_no", explode("tally.others").alias("word"))
            .join(self.counts, "word")
            .groupBy("row_no")
            .agg(
                expr("count(*) AS n_found"),
                F.sum(log10(col("n") + SMOOTHING)).alias("log_counts"),
            )
        )
        n_tokens = col("tally.n_tokens")
        n_unknown = size("tally.others") - zeroifnull("n_found")
        log_numerator = (
            col("tally.log_counts")
            + zeroifnull("log_counts")
            + n_unknown * math.log10(SMOOTHING)
        )
        return indexed_stats.join(
            materialise_to_parquet(rare_word_stats, "rare-words"), "row_no", "left"
        ).select(
            *token_stats.drop("tally").columns,
            n_tokens.alias("n_tokens"),
            (n_tokens - n_unknown).alias("n_known"),
            lit(self.n_tokens).cast("bigint").alias("train_tokens"),
            (
                log_numerator
                - n_tokens
                * math.log10(self.n_tokens + SMOOTHING * (self.n_distinct + 1))
            ).alias("base_score"),
        )


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most `limit` of the most frequent rows, using a histogram of `n` to choose the cutoff.

    This avoids a top-k query, which would send k rows from every partition to a single task.
    """
    frequency_bin = floor(8 * log2("n")).alias("magnitude")
    n_words = 0
    for bin_index, bin_count in sorted(
        counts.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        if (n_words := n_words + bin_count) > limit:
            return counts.filter(frequency_bin > bin_index)
    return counts


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the offsets delimiting each text's tokens."""
    terminated_texts = pc.binary_join_element_wise(
        texts.cast(pa.binary()), b"", b" "
    ).view(pa.string())
    tokens = pc.ascii_split_whitespace(
        pc.ascii_ltrim_whitespace(pc.ascii_lower(terminated_texts))
    )
    return tokens.flatten().view(pa.binary()), tokens.offsets.to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], BATCH_BYTES):
            yield pa.record_batch(
                _tokenize(batch["text"][row_slice])[0].value_counts().flatten(),
                ["word", "n"],
            )


def _compute_token_stats(frequent: Broadcast, texts: pa.Array) -> pa.Array:
    tokens, offsets = _tokenize(texts)
    counts = (
        frequent.value["n"]
        .take(pc.index_in(tokens, frequent.value["word"]))
        .fill_null(0)
        .to_numpy()
    )
    is_rare = counts == 0
    log_counts = np.add.reduceat(
        np.where(is_rare, 0, np.log10(counts + SMOOTHING)), offsets[:-1]
    )
    rare_words = to_lists(
        tokens.filter(is_rare), np.add.reduceat(is_rare, offsets[:-1])
    )
    n_tokens = np.diff(offsets).astype(np.int64)
    return pa.StructArray.from_arrays(
        [n_tokens, log_counts, rare_words], ["n_tokens", "log_counts", "others"]
    )
