"""Remove passages that occur earlier in the corpus (Lee et al., 2022) by merging Burrows-Wheeler transforms (BWTs).

Identical text windows share an anchor (see `fragments`), so the corpus can be partitioned by anchor into independent
*buckets*. The BWT of each shard in a bucket is computed separately. One task then merges the bucket's BWTs and finds
repeats as intervals with long common prefixes. Three steps keep that work proportional to the amount of repeated text:

* Fragments with a unique anchor cannot match anything, so their bytes are never shuffled.
* Identical fragments are deduplicated before the shuffle, keeping only the earliest occurrence.
* Skewed anchors, with too many distinct fragments for a bucket, are split into windows and deduplicated the same way.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    octet_length,
    regexp_extract,
    shiftright,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from fitloom.llm import bwt
from fitloom.llm.batches import (
    BATCH_BYTES,
    to_binary_array,
    run_start_mask,
    flat,
    lengths_to_offsets,
    concat_ranges,
    slices_by_bytes,
)
from fitloom.llm.fragments import MAX_WIDTH, MIN_WIDTH, Fragments, split_into_fragments
from fitloom.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    join_document_results,
    as_column,
    document_key_columns,
    to_utf8_bytes,
)
from fitloom.plans.lineage import materialise_to_parquet

MIN_BYTES = 100
BUCKET_BYTES = 2**17
SHARDS_PER_BUCKET = 4
MAX_ANCHOR_BYTES = 2**20
_FRAGMENT_BATCH_BYTES = 2**20
_SPAN_SCHEMA = "key_id bigint, key_hash bigint, start bigint, end bigint"
_POSITION_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start"]


def find_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Add a `spans` column with the maximal UTF-8 byte ranges (`start`, exclusive `end`) that repeat earlier text.

    A byte is repeated if it lies in a substring of `min_bytes` that also starts in a document with a smaller id, or
    earlier in the same document. Matches may overlap but never cross documents. Texts that are null, empty or shorter
    than `min_bytes` have no spans. Duplicate rows count as one document, and texts sharing an id are ordered by hash.
    """
    if not MIN_WIDTH <= min_bytes <= MAX_WIDTH:
        raise ValueError(f"repeats must be from {MIN_WIDTH} to {MAX_WIDTH} bytes long")
    texts = docs.select(
        *document_key_columns(doc_id, text), to_utf8_bytes(text).alias("text")
    )
    distinct_fragments, duplicate_spans = _deduplicate_fragments(
        _find_shared_fragments(texts, min_bytes)
    )
    anchors = distinct_fragments.groupBy("anchor").agg(
        expr("count(*) AS n"), expr("sum(end - start) AS n_bytes")
    )
    anchors = materialise_to_parquet(anchors.filter("n > 1"), "anchors")
    is_skewed = col("n_bytes") > max_anchor_bytes
    spans = duplicate_spans.union(
        _find_repeats_across_shards(
            distinct_fragments, anchors.filter(~is_skewed), min_bytes
        )
    )
    if not anchors.filter(is_skewed).isEmpty():
        spans = spans.union(
            _deduplicate_fragments(
                _windows(
                    distinct_fragments.join(anchors.filter(is_skewed), "anchor"),
                    min_bytes,
                )
            )[1]
        )
    docs_with_spans = join_document_results(
        docs,
        materialise_to_parquet(_merge_overlapping_spans(spans), "repeats"),
        doc_id,
        text,
    )
    return docs_with_spans.withColumn("spans", coalesce("spans", array()))


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Run `find_repeats` and remove the resulting `spans` from the text.

    A character is removed if its first byte lies in a span. Null text stays null.
    """

    def align_to_char_boundary(offset: Column) -> Column:
        next_bytes_hex = F.hex(
            substring(to_utf8_bytes(text), (offset + 1).cast("int"), lit(3))
        )
        return offset + shiftright(
            length(regexp_extract(next_bytes_hex, "^([89AB].)*", 0)), 1
        )

    aligned_spans = transform(
        "spans",
        lambda span: _span_struct(
            align_to_char_boundary(span.start), align_to_char_boundary(span.end)
        ),
    )
    remaining_text = when(
        as_column(text).isNotNull(),
        remove_byte_spans(text, aligned_spans).cast("string"),
    )
    return find_repeats(docs, min_bytes, doc_id, text).withColumn(text, remaining_text)


def remove_byte_spans(text: Column | str, spans: Column | str) -> Column:
    """Return the bytes of `text` with `spans` removed. The spans must be sorted and disjoint."""
    text_bytes = to_utf8_bytes(text)
    spans = as_column(spans)
    gaps = zip_with(
        concat(array(lit(0)), spans.end),
        concat(spans.start, array(octet_length(text_bytes))),
        lambda start, end: _span_struct(start.cast("int"), end.cast("int")),
    )

    def concat_gaps(data: Column) -> Column:
        segments = transform(
            gaps,
            lambda gap: substring(data, gap.start + 1, gap.end - gap.start).cast(
                "string"
            ),
        )
        return concat_ws("", segments).cast("binary")

    # Bind the text to a lambda argument so it is converted to bytes once instead of once per gap.
    return transform(array(text_bytes), concat_gaps)[0]


def _find_shared_fragments(texts: DataFrame, width: int) -> DataFrame:
    """Return fragments whose anchor occurs more than once, excluding the rest with a per-document bitmap."""
    anchors = texts.mapInArrow(
        partial(_extract_anchors, width),
        "anchor bigint, key_id bigint, key_hash bigint, number bigint",
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        expr("count(*) AS n"),
        *(F.min(c).alias(c) for c in (*DOCUMENT_KEY_COLUMNS, "number")),
    )
    singleton_bitmaps = (
        anchor_counts.filter("n = 1")
        .groupBy(*DOCUMENT_KEY_COLUMNS, expr("number DIV 64 AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(number % 64))) AS bits"))
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(collect_list(struct("word", "bits")).alias("lone"))
    )
    texts_with_bitmaps = texts.join(
        materialise_to_parquet(singleton_bitmaps, "lone-anchors"),
        list(DOCUMENT_KEY_COLUMNS),
        "left",
    )
    return materialise_to_parquet(
        texts_with_bitmaps.mapInArrow(
            partial(_pieces, width), f"{_SPAN_SCHEMA}, anchor bigint, piece binary"
        ),
        "fragments",
    )


def _deduplicate_fragments(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the earliest occurrence of each distinct fragment and the spans of its later duplicates."""
    earliest = fragments.groupBy("anchor", "piece").agg(
        F.min(struct(*_POSITION_COLUMNS, "end")).alias("first")
    )
    distinct_fragments = materialise_to_parquet(
        earliest.select("first.*", "anchor", "piece"), "first-fragments"
    )
    return distinct_fragments, fragments.join(
        distinct_fragments, _POSITION_COLUMNS, "left_anti"
    ).select(*_POSITION_COLUMNS, "end")


def _windows(fragments: DataFrame, width: int) -> DataFrame:
    return fragments.withColumn(
        "shift", expr(f"explode(sequence(0, length(piece) - {width}))")
    ).selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "start + shift AS start",
        f"start + shift + {width} AS end",
        "anchor",
        f"substring(piece, shift + 1, {width}) AS piece",
    )


def _find_repeats_across_shards(
    fragments: DataFrame, anchors: DataFrame, width: int
) -> DataFrame:
    n_buckets = 1 + (anchors.agg(F.sum("n_bytes")).first()[0] or 0) // BUCKET_BYTES
    sharded_fragments = fragments.join(anchors, "anchor").selectExpr(
        f"pmod(xxhash64(anchor), {n_buckets}) AS bucket",
        f"pmod(key_hash, {SHARDS_PER_BUCKET}) AS shard",
        "struct(key_id, key_hash, end) AS place",
        "piece",
    )
    schema = f"bucket bigint, symbols binary, places array<{sharded_fragments.schema['place'].dataType.simpleString()}>"
    shard_bwts = sharded_fragments.groupBy("bucket", "shard").applyInArrow(
        _compute_shard_bwt, schema
    )
    return materialise_to_parquet(
        shard_bwts.groupBy("bucket").applyInArrow(
            lambda shards: _find_bucket_repeats(shards, width), _SPAN_SCHEMA
        ),
        "merged",
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    Starts and ends are sorted independently. A merged span ends wherever the next start exceeds the current end.
    """
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("parts")
    )
    return spans_by_doc.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "sort_array(parts.start) AS starts",
        "sort_array(parts.end) AS ends",
    ).selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        """zip_with(
            filter(starts, (start, at) -> at = 0 OR start > get(ends, at - 1)),
            filter(ends, (stop, at) -> at = size(ends) - 1 OR get(starts, at + 1) > stop),
            (start, stop) -> named_struct('start', start, 'end', stop)) AS spans""",
    )


def _span_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _fragment_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, Fragments]]:
    for batch in batches:
        for row_slice in slices_by_bytes(batch["text"], BATCH_BYTES):
            yield batch[row_slice], split_into_fragments(
                *flat(batch["text"][row_slice]), width
            )


def _extract_anchors(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, fragments in _fragment_batches(batches, width):
        keys = (batch[name].take(fragments.text_no) for name in DOCUMENT_KEY_COLUMNS)
        yield pa.record_batch(
            [fragments.anchor, *keys, fragments.number],
            ["anchor", *DOCUMENT_KEY_COLUMNS, "number"],
        )


def _pieces(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, fragments in _fragment_batches(batches, width):
        word_indices, bitmasks = (
            field.to_numpy() for field in batch["lone"].flatten().flatten()
        )
        text_indices = np.repeat(
            np.arange(len(batch)), batch["lone"].value_lengths().fill_null(0)
        )
        mask_indices, bit_indices = np.nonzero(
            np.unpackbits(bitmasks.view(np.uint8), bitorder="little").reshape(-1, 64)
        )
        singleton_indices = (
            np.searchsorted(fragments.text_no, text_indices) + 64 * word_indices
        )[mask_indices] + bit_indices
        shared_indices = np.delete(np.arange(len(fragments.anchor)), singleton_indices)
        for chunk_indices in np.array_split(
            shared_indices, 1 + len(shared_indices) * width // _FRAGMENT_BATCH_BYTES
        ):
            if len(chunk_indices):
                yield _build_fragment_batch(batch, fragments.take(chunk_indices))


def _build_fragment_batch(batch: pa.RecordBatch, found: Fragments) -> pa.RecordBatch:
    """Build a record batch of fragments, collapsing the consecutive duplicates that periodic text produces.

    The second fragment in a run is always a duplicate, so its span is extended to cover the rest of the run.
    """
    data, offsets = flat(batch["text"])
    fragment_bytes = to_binary_array(
        data[concat_ranges(found.start, found.end - found.start)],
        lengths_to_offsets(found.end - found.start),
    )
    is_consecutive = ~run_start_mask(
        found.text_no, found.number - np.arange(len(fragment_bytes))
    )
    is_duplicate = is_consecutive & np.append(
        False, pc.equal(fragment_bytes[1:], fragment_bytes[:-1])
    ).astype(bool)
    keep_indices = np.flatnonzero(~(is_duplicate & np.roll(is_duplicate, 1)))
    text_indices = found.text_no[keep_indices]
    ends = found.end[np.append(keep_indices[1:], len(fragment_bytes)) - 1]
    keys = batch.select(DOCUMENT_KEY_COLUMNS).take(text_indices).columns
    spans = [found.start[keep_indices], ends] - offsets[text_indices]
    return pa.record_batch(
        [*keys, *spans, found.anchor[keep_indices], fragment_bytes.take(keep_indices)],
        [*_POSITION_COLUMNS, "end", "anchor", "piece"],
    )


def _compute_shard_bwt(shard: pa.Table) -> pa.Table:
    symbols = bwt.transform(*flat(shard["piece"].combine_chunks()))
    positions = pa.ListArray.from_arrays(
        [0, len(shard)], shard["place"].combine_chunks()
    )
    return pa.table(
        {
            "bucket": shard["bucket"][:1],
            "symbols": [symbols.tobytes()],
            "places": positions,
        }
    )


def _find_bucket_repeats(shard_bwts: pa.Table, width: int) -> pa.Table:
    """Return the spans of a bucket's duplicate windows, excluding the earliest window in each repeated interval."""
    sharded_bwt = bwt.ShardedBWT(
        [
            np.frombuffer(symbols, bwt.SYMBOL)
            for symbols in shard_bwts["symbols"].to_pylist()
        ]
    )
    merged_rows, lcp = sharded_bwt.merge(width)
    interval_starts, interval_sizes = bwt.find_repeated_intervals(lcp, width)
    fragment_indices, suffix_lengths = (
        values[merged_rows[concat_ranges(interval_starts, interval_sizes)]]
        for values in sharded_bwt.locate()
    )
    key_ids, key_hashes, ends = map(
        np.asarray, shard_bwts["places"].combine_chunks().flatten().flatten()
    )
    # Window ids are consecutive within a fragment and increase in corpus order.
    corpus_order = np.lexsort([ends, key_hashes, key_ids])
    stride = 2 * width
    window_ids = (
        np.argsort(corpus_order)[fragment_indices] + 1
    ) * stride - suffix_lengths
    earliest_ids = np.minimum.reduceat(
        window_ids, lengths_to_offsets(interval_sizes)[:-1]
    )
    duplicate_ids = np.sort(
        window_ids[window_ids != np.repeat(earliest_ids, interval_sizes)]
    )
    run_starts = np.flatnonzero(
        run_start_mask(duplicate_ids - np.arange(len(duplicate_ids)))
    )
    fragment_indices = corpus_order[duplicate_ids[run_starts] // stride]
    span_starts = ends[fragment_indices] - stride + duplicate_ids[run_starts] % stride
    spans = [
        key_ids[fragment_indices],
        key_hashes[fragment_indices],
        span_starts,
        span_starts + np.diff(run_starts, append=len(duplicate_ids)) + width - 1,
    ]
    return pa.table(spans, [*_POSITION_COLUMNS, "end"])
