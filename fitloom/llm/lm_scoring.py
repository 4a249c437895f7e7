"""Score how typical each text is of a corpus, using a context-mixing model and a unigram baseline."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    monotonically_increasing_id,
    struct,
)

from fitloom.functions.arrow import to_lists, to_matrix
from fitloom.functions.sql_text import quoted
from fitloom.llm.batches import (
    BATCH_BYTES,
    to_binary_array,
    flat,
    slices_by_bytes,
    apply_text_udf,
)
from fitloom.llm.context_mixing import (
    CONTEXT_MASK,
    SLOT_CELLS,
    SLOT_NODES,
    ContextMixer,
    SlotTable,
    counts_to_log_odds,
)
from fitloom.llm.tables import unpack_row_struct, to_utf8_bytes
from fitloom.llm.word_counts import (
    MAX_FREQUENT_WORDS,
    TOKEN_STATS_TYPE,
    WordCounts,
    most_frequent,
)
from fitloom.plans.lineage import materialise_to_parquet

# This byte never occurs in valid UTF-8.
END_OF_TEXT = 0xFF
FREQUENT_SLOTS = 2**20


def score_documents(
    docs: DataFrame,
    training_docs: DataFrame,
    mixer: ContextMixer = ContextMixer(),
    text_col: str = "text",
    frequent_words: int = MAX_FREQUENT_WORDS,
    frequent_slots: int = FREQUENT_SLOTS,
) -> DataFrame:
    """Replace the text column of `docs` with scores from models trained on `training_docs`, including duplicates.

    `score` is the mixer's log10 probability of the text's bytes plus an end marker, and `bits_per_byte` is their mean
    cost. See `WordCounts.settle` for the other columns. A null or empty text is scored as the end marker alone. With
    no training rows, every byte costs eight bits. `frequent_words` and `frequent_slots` limit the broadcast size
    without affecting results: the remaining entries of both models are joined to the texts that need them.
    """
    slots = train_predictors(training_docs, mixer, text_col)
    word_counts = WordCounts(training_docs, text_col, frequent_words)
    top_slots = most_frequent(slots, frequent_slots)
    min_count = top_slots.agg(F.min("n")).first()[0]
    rare_slots = slots if min_count is None else slots.filter(col("n") < min_count)
    top_slots_arrow = top_slots.select("slot", "predictions").toArrow()
    broadcast_slots = docs.sparkSession.sparkContext.broadcast(
        _build_slot_table(
            *(column.combine_chunks() for column in top_slots_arrow.columns)
        )
    )
    compute_token_stats = word_counts.tally_function()

    def score_batch(texts: pa.Array) -> pa.Array:
        bits, contexts, n_missing = mixer.bits_or_missing(
            *_append_end_markers(texts), broadcast_slots.value
        )
        missing_contexts = to_lists(pa.array(contexts), n_missing)
        return pa.StructArray.from_arrays(
            [bits, missing_contexts, compute_token_stats(texts)],
            ["bits", "missing", "tally"],
        )

    score_struct = apply_text_udf(
        text_col,
        lambda: score_batch,
        f"struct<bits: double, missing: array<bigint>, tally: {TOKEN_STATS_TYPE}>",
    )
    partial_scores = docs.select(
        struct("*").withField(quoted(text_col), lit("")).alias("_row"),
        to_utf8_bytes(text_col).alias("text"),
        score_struct.alias("found"),
    ).selectExpr(
        "_row",
        "octet_length(text) + 1 AS n_bytes",
        "if(size(found.missing) > 0, text, NULL) AS text",
        "found.*",
    )
    scores = _fill_missing_bits(
        partial_scores, mixer, rare_slots, broadcast_slots
    ).select(
        "_row",
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
        "tally",
    )
    return unpack_row_struct(word_counts.settle(scores)).drop(text_col)


def train_predictors(
    docs: DataFrame, mixer: ContextMixer, text_col: Column | str = "text"
) -> DataFrame:
    """Return one row per `slot` seen in `docs`, with its occurrence count `n` and its `predictions`.

    Only the longest contexts are counted in the texts. All slot counts are derived from those totals.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_bytes(batch["text"], BATCH_BYTES):
                ngrams, counts = np.unique(
                    mixer.grams(*_append_end_markers(batch["text"][row_slice])),
                    return_counts=True,
                )
                yield pa.record_batch({"gram": ngrams.view(np.int64), "n": counts})

    def expand_to_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot_keys, nibbles = mixer.cells(batch["gram"].to_numpy().view(np.uint64))
            counts = batch["n"].to_numpy().repeat(2 * len(mixer.orders))
            yield pa.record_batch(
                {"slot": slot_keys.ravel(), "half": nibbles.ravel(), "n": counts}
            )

    def compute_predictions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            counts = to_matrix(batch["counts"])
            predictions = to_binary_array(
                counts_to_log_odds(counts).ravel(),
                np.arange(len(counts) + 1) * SLOT_NODES,
            )
            yield pa.record_batch(
                {
                    "slot": batch["slot"],
                    "n": counts.sum(axis=1),
                    "predictions": predictions,
                }
            )

    nibble_counts = (
        expr(f"sum(if(half = {nibble}, n, 0))") for nibble in range(SLOT_CELLS)
    )
    slots = (
        docs.select(to_utf8_bytes(text_col).alias("text"))
        .mapInArrow(count_ngrams, "gram bigint, n bigint")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .mapInArrow(expand_to_slots, "slot bigint, half bigint, n bigint")
        .groupBy("slot")
        .agg(array(*nibble_counts).alias("counts"))
        .mapInArrow(compute_predictions, "slot bigint, n bigint, predictions binary")
    )
    return materialise_to_parquet(slots, "slots")


def _fill_missing_bits(
    partial_scores: DataFrame,
    mixer: ContextMixer,
    rare_slots: DataFrame,
    broadcast_slots: Broadcast,
) -> DataFrame:
    """Compute `bits` for each `text` with `missing` contexts by joining to the rare slots.

    A slot in neither `broadcast_slots` nor `rare_slots` was not seen in training. Rare slots are grouped into one row
    per context, so the join produces at most one row per predictor and byte of a text.
    """

    @arrow_udf("double")
    def compute_bits(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, slot_lists in batches:
            for row_slice in slices_by_bytes(texts, BATCH_BYTES):
                rare_slot_table = _build_slot_table(
                    *slot_lists[row_slice].flatten().flatten()
                )
                yield pa.array(
                    mixer.bits(
                        *_append_end_markers(texts[row_slice]),
                        broadcast_slots.value,
                        rare_slot_table,
                    )
                )

    indexed_df = materialise_to_parquet(
        partial_scores.withColumn("row_no", monotonically_increasing_id()),
        "measured-texts",
    )
    slots_by_context = rare_slots.groupBy(
        col("slot").bitwiseAND(CONTEXT_MASK).alias("context")
    ).agg(collect_list(struct("slot", "predictions")).alias("slots"))
    slots_by_row = (
        indexed_df.select("row_no", explode("missing").alias("context"))
        .join(slots_by_context, "context")
        .groupBy("row_no")
        .agg(flatten(collect_list("slots")).alias("rare"))
    )
    pending_df = indexed_df.filter("size(missing) > 0").join(
        materialise_to_parquet(slots_by_row, "rare-slots"), "row_no", "left"
    )
    rescored_df = pending_df.withColumn("bits", compute_bits("text", "rare")).drop(
        "rare"
    )
    return (
        indexed_df.filter("size(missing) = 0")
        .unionByName(rescored_df)
        .drop("row_no", "text", "missing")
    )


def _build_slot_table(keys: pa.Array, predictions: pa.Array) -> SlotTable:
    return SlotTable.of(
        keys.to_numpy(), flat(predictions)[0].view(np.int8).reshape(-1, SLOT_NODES)
    )


def _append_end_markers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat(texts)
    return np.insert(data, offsets[1:], END_OF_TEXT), offsets + np.arange(len(offsets))
