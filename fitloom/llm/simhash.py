"""Near-duplicate detection with SimHash (Charikar, 2002), using BK-trees to find all pairs within a Hamming radius.

Fingerprints that differ in at most r of their r + m blocks match in at least m blocks. Each combination of m blocks
therefore defines a set of *buckets*, and every matching pair shares a bucket. Buckets are hash-partitioned into
*shards* of bounded size. A BK-tree is built for each shard and queried with fingerprints from the same bucket.
"""

import math
from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    size,
    sort_array,
    struct,
)

from fitloom.functions.arrow import to_lists
from fitloom.llm import bk_trees
from fitloom.llm.batches import lengths_to_offsets, apply_text_udf
from fitloom.llm.components import (
    EDGE_SCHEMA,
    SpanningForest,
    connected_components,
    relabel,
)
from fitloom.llm.hashing import shingle_hashes
from fitloom.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    as_column,
    document_key_columns,
    select_unique_documents,
)
from fitloom.plans.execution import get_parallelism
from fitloom.plans.lineage import materialise_to_parquet

SEED = 42
SHARD_SIZE = 512
MAX_BROADCAST_NODES = 50_000
_EXPECTED_BUCKET_SIZE = 32
_SHINGLES_PER_BATCH = 2**15


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Return the SimHash fingerprint of a text as a `bigint`, or 0 if the text has no words.

    A bit is set if it is set in more than half of the text's shingle hashes.
    """

    def compute_fingerprint(text_bytes: bytes) -> int:
        hashes = shingle_hashes(text_bytes, shingle_words, SEED)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()

    return apply_text_udf(
        text,
        lambda: lambda texts: pa.array(
            map(compute_fingerprint, texts.to_pylist()), "int64"
        ),
        "bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, the document key columns, `fingerprint`, `component_id` and `is_first` for each row.

    Fingerprints are connected if their Hamming distance is at most `radius`. Texts with no words have fingerprint 0,
    which is matched like any other. `component_id` is the smallest id in the connected component, and is null only if
    all its ids are null. `is_first` flags the document with the smallest document key in each group.
    """
    fingerprint = simhash(text, shingle_words).alias("fingerprint")
    doc_fingerprints = materialise_to_parquet(
        docs.select(
            as_column(doc_id).alias("doc_id"),
            *document_key_columns(doc_id, text),
            fingerprint,
        ),
        "simhash",
    )
    components = connected_components(
        find_hamming_edges(doc_fingerprints.select("fingerprint"), radius)
    )
    labelled_docs = materialise_to_parquet(
        relabel(
            doc_fingerprints.withColumn("component", col("fingerprint")),
            "component",
            components,
        ),
        "groups",
    )
    representatives = materialise_to_parquet(
        labelled_docs.groupBy("component").agg(
            F.min(struct(*DOCUMENT_KEY_COLUMNS, "doc_id")).alias("first")
        ),
        "firsts",
    )
    return labelled_docs.join(representatives, "component").select(
        *doc_fingerprints.columns,
        col("first.doc_id").alias("component_id"),
        expr("first.key_id = key_id AND first.key_hash = key_hash AS is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the smallest id and preserving all columns."""
    representatives = find_near_duplicate_groups(
        docs, shingle_words, radius, doc_id, text
    ).filter("is_first")
    return select_unique_documents(
        docs, representatives.select(*DOCUMENT_KEY_COLUMNS), doc_id, text
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = SHARD_SIZE,
    max_broadcast_nodes: int = MAX_BROADCAST_NODES,
) -> DataFrame:
    """Return a sparse edge list with the same connected components as all `fingerprint` pairs within `radius`.

    Fingerprints are deduplicated first, and a large bucket of near duplicates is searched by one task per shard pair.
    Only fingerprints that share a bucket are indexed. The trees are broadcast if they have at most
    `max_broadcast_nodes` nodes in total; otherwise they are shuffled to the tasks that search them.
    """
    if not 0 <= radius <= 16:
        raise ValueError("the radius must be from 0 to 16 bits")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forest, probes = SpanningForest(), batch["probes"]
            tree_indices = np.repeat(np.arange(len(probes)), probes.value_lengths())
            nodes, offsets = _flatten_with_offsets(batch["fingerprints"])
            tree_edges = batch["edges"].flatten().to_numpy()
            for matches in bk_trees.search(
                nodes,
                tree_edges,
                offsets,
                probes.flatten().to_numpy(),
                tree_indices,
                radius,
            ):
                forest.add(*matches)
            yield pa.record_batch(
                [*map(np.ascontiguousarray, forest.links())], ["a", "b"]
            )

    trees = _build_shard_trees(
        materialise_to_parquet(fingerprints.distinct(), "fingerprints"),
        radius,
        shard_size,
    )
    probes = trees.selectExpr(
        "bucket", "explode(sequence(0L, shard)) AS shard", "fingerprints AS probes"
    )
    if (trees.agg(F.sum(size("fingerprints"))).first()[0] or 0) <= max_broadcast_nodes:
        trees = broadcast(trees)
    shard_pairs = probes.join(trees, ["bucket", "shard"]).select(
        "probes", "fingerprints", "edges"
    )
    return shard_pairs.repartition(get_parallelism(trees.sparkSession)).mapInArrow(
        find_edges, EDGE_SCHEMA
    )


def build_block_masks(n_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `radius` are equal under at least one mask.

    Larger inputs use more and wider masks to limit accidental bucket collisions.
    """
    target_bits = math.log2(max(n_fingerprints / _EXPECTED_BUCKET_SIZE, 1))
    n_matching_blocks = max(2, math.ceil(radius * target_bits / (64 - target_bits)))
    n_blocks = radius + n_matching_blocks
    blocks = [
        2**end - 2**start
        for start, end in pairwise(
            64 * block // n_blocks for block in range(n_blocks + 1)
        )
    ]
    return [
        (sum(selected_blocks) + 2**63) % 2**64 - 2**63
        for selected_blocks in combinations(blocks, n_matching_blocks)
    ]


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    masks = [
        lit(mask).cast("bigint")
        for mask in build_block_masks(fingerprints.count(), radius)
    ]
    bucket_members = fingerprints.withColumn("mask", explode(array(*masks))).selectExpr(
        "xxhash64(mask, mask & fingerprint) AS bucket", "fingerprint"
    )
    candidate_buckets = materialise_to_parquet(
        bucket_members.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    shards = (
        bucket_members.join(candidate_buckets, "bucket")
        .groupBy(
            "bucket",
            expr(f"pmod(xxhash64(fingerprint), ceil(count / {shard_size})) AS shard"),
        )
        .agg(sort_array(collect_list("fingerprint")).alias("fingerprints"))
    )
    return materialise_to_parquet(
        shards.mapInArrow(
            _build_tree_batches, f"{shards.schema.toDDL()}, edges array<int>"
        ),
        "trees",
    )


def _build_tree_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, offsets = _flatten_with_offsets(batch["fingerprints"])
        yield batch.append_column(
            "edges",
            to_lists(pa.array(bk_trees.build_trees(nodes, offsets)), np.diff(offsets)),
        )


def _flatten_with_offsets(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return list_array.flatten().to_numpy(), lengths_to_offsets(
        list_array.value_lengths().to_numpy()
    )
