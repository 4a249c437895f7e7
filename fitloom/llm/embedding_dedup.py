"""Find near-duplicate embeddings with an exact cosine similarity join (epsilon grid order).

Distinct vectors are sorted by grid cell on the leading principal axes and split into blocks. Spark joins intervals
of that order top-down until it reaches block pairs, shuffling only bounding boxes and pruning pairs that are provably
too far apart. Tasks continue the join within each remaining pair (`grid_order`) and return counts and spanning
forests instead of the full edge list. Vectors spread uniformly over many dimensions cannot be pruned: any exact join
on them is quadratic.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    exists,
    expr,
    floor,
    forall,
    mode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from fitloom.functions.arrow import to_double_lists, to_matrix
from fitloom.llm import grid_order
from fitloom.llm.components import SpanningForest, connected_components, relabel
from fitloom.llm.tables import as_column
from fitloom.operators.ordering import number_rows
from fitloom.plans.execution import get_parallelism
from fitloom.plans.lineage import materialise_to_parquet

COSINE_THRESHOLD = 0.9
N_PRINCIPAL_AXES = 16
BLOCK_VALUES = 2**19
_FAN_OUT = 16
_CHILDREN = f"explode(sequence(0, {_FAN_OUT - 1}))"
_BOX_GAP = " + ".join(
    f"pow(greatest(box_a.low[{axis}] - box_b.high[{axis}], box_b.low[{axis}] - box_a.high[{axis}], 0), 2)"
    for axis in range(N_PRINCIPAL_AXES)
)


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept` for each row.

    `n_links` counts the other rows it matches, `component_id` is the smallest ID in its connected component, and
    `kept` is true if that is the row's own ID.

    Rows match when their double-precision cosine similarity is at least `threshold`, so identical vectors and duplicate
    rows always match. Vectors that are null, empty or zero, or contain a null or non-finite value, never match, nor do
    vectors of different lengths. A null ID is kept only if its component has no other ID.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    df = df.select(
        as_column(vec_id).alias("vec_id"),
        _usable(as_column(embedding).cast("array<double>")).alias("vector"),
    )
    valid_df = df.dropna(subset="vector")
    distinct_vectors = valid_df.groupBy("vector").agg(
        expr("count(*) AS copies"), expr("min(vec_id) AS id")
    )
    sorted_vectors = _with_grid_order(
        materialise_to_parquet(distinct_vectors, "vectors"),
        grid_order.epsilon(threshold),
    )
    pairs = find_candidate_block_pairs(
        _build_blocks(sorted_vectors, block_values), grid_order.epsilon(threshold)
    )
    edges = materialise_to_parquet(
        pairs.mapInArrow(
            partial(_join_blocks, threshold), "a bigint, b bigint, n bigint"
        ),
        "vector-links",
    )
    degrees = edges.groupBy(col("a").alias("node")).agg(F.sum("n").alias("n"))
    nodes = sorted_vectors.join(degrees, "node", "left").selectExpr(
        "vector", "id", "copies - 1 + coalesce(n, 0) AS n_links", "node AS component"
    )
    nodes = materialise_to_parquet(
        relabel(nodes, "component", connected_components(edges.select("a", "b"))),
        "vector-groups",
    )
    component_ids = materialise_to_parquet(
        nodes.groupBy("component").agg(F.min("id").alias("component_id")), "least-ids"
    )
    clustered = df.join(
        nodes.join(component_ids, "component"), "vector", "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return clustered.withColumn("kept", expr("vec_id <=> component_id"))


def compute_principal_axes(vectors: DataFrame, n_dims: int) -> np.ndarray:
    """Return the leading principal axes of the normalised vectors of length `n_dims`, as matrix columns.

    Only the aggregated moments are collected to the driver.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_dims + 1, n_dims + 1))
        for batch in batches:
            augmented = np.insert(
                np.divide(*grid_order.rescale_vectors(to_matrix(batch["vector"]))),
                0,
                1,
                axis=1,
            )
            sums += augmented.T @ augmented
        yield pa.record_batch(
            [np.flatnonzero(sums), sums[sums != 0]], ["cell", "total"]
        )

    partial_sums = (
        vectors.filter(size("vector") == n_dims)
        .select("vector")
        .mapInArrow(compute_moments, "cell bigint, total double")
    )
    totals = partial_sums.groupBy("cell").sum("total").toArrow()
    sums = np.zeros((n_dims + 1, n_dims + 1))
    sums.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    scatter = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / max(sums[0, 0], 1)
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :N_PRINCIPAL_AXES]


def _usable(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return when(is_finite & exists(vector, lambda value: value != 0), vector)


def _with_grid_order(vectors: DataFrame, cell_size: float) -> DataFrame:
    """Add `coordinates` and the grid order index, `node`. Only vectors of the most common length use the PCA axes."""
    modal_length = vectors.agg(mode(size("vector"), True)).first()[0] or 1
    axes = compute_principal_axes(vectors, modal_length)

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        lengths = batch.value_lengths().to_numpy()
        coordinates = np.zeros((len(batch), N_PRINCIPAL_AXES))
        for length in np.unique(lengths):
            unit_vectors = np.divide(
                *grid_order.rescale_vectors(to_matrix(batch.filter(lengths == length)))
            )
            coordinates[lengths == length, :length] = (
                unit_vectors @ axes
                if length == modal_length
                else unit_vectors[:, :N_PRINCIPAL_AXES]
            )
        return to_double_lists(coordinates)

    projected = vectors.withColumn("coordinates", project("vector"))
    with_cells = projected.withColumn(
        "cells", transform("coordinates", lambda value: floor(value / cell_size))
    )
    numbered = number_rows(with_cells, [size("vector"), "cells", "coordinates"])
    return numbered.selectExpr(
        "row_no AS node", "vector", "coordinates", "copies", "id"
    )


def _build_blocks(sorted_vectors: DataFrame, block_values: int) -> DataFrame:
    """Group consecutive vectors into blocks of about `block_values` values.

    Blocks are joined on vector `length`, so block numbers only need to be unique within each length.
    """
    block_id = expr(
        f"node DIV greatest({block_values} DIV (size(vector) + {N_PRINCIPAL_AXES}), 1) AS number"
    )
    coordinates = col("coordinates")
    blocks = sorted_vectors.groupBy(size("vector").alias("length"), block_id).agg(
        _bounding_box(coordinates, coordinates),
        sort_array(
            collect_list(struct("node", "copies", "vector", "coordinates"))
        ).alias("members"),
    )
    return materialise_to_parquet(blocks, "vector-blocks")


def find_candidate_block_pairs(blocks: DataFrame, max_distance: float) -> DataFrame:
    """Return `members_a` and `members_b` for each block pair that remains after top-down bounding box pruning."""
    max_block_id = blocks.agg(F.max("number")).first()[0] or 0
    span = _FAN_OUT
    while span <= max_block_id:
        span *= _FAN_OUT
    pairs = blocks.selectExpr("length", "0L AS a", "0L AS b").distinct()
    while span := span // _FAN_OUT:
        intervals = blocks.groupBy("length", expr(f"number DIV {span} AS number"))
        boxes = intervals.agg(_bounding_box(col("box.low"), col("box.high")))
        for side in "ab":
            children = pairs.withColumn("child", expr(_CHILDREN))
            children = children.withColumn(
                side, col(side) * _FAN_OUT + col("child")
            ).drop("child")
            pairs = children.join(
                boxes.toDF("length", side, f"box_{side}"), ["length", side]
            )
        candidates = pairs.filter("a <= b").filter(expr(_BOX_GAP) <= max_distance**2)
        pairs = materialise_to_parquet(
            candidates.select("length", "a", "b"), "interval-pairs"
        )
    for side in "ab":
        members = blocks.selectExpr(
            "length", f"number AS {side}", f"members AS members_{side}"
        )
        pairs = pairs.join(members, ["length", side])
    return pairs.repartition(
        get_parallelism(blocks.sparkSession), "length", "a", "b"
    ).select("members_a", "members_b")


def _bounding_box(low: Column, high: Column) -> Column:
    lower_bounds, upper_bounds = (
        array(*(agg_fn(values[axis]) for axis in range(N_PRINCIPAL_AXES)))
        for agg_fn, values in ((F.min, low), (F.max, high))
    )
    return struct(lower_bounds.alias("low"), upper_bounds.alias("high")).alias("box")


def _join_blocks(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b in zip(batch["members_a"], batch["members_b"]):
            yield _find_block_pair_edges(a.values, b.values, threshold)


def _find_block_pair_edges(
    a: pa.StructArray, b: pa.StructArray, threshold: float
) -> pa.RecordBatch:
    """Return each matched node `a`, its spanning forest root `b` and its matching row count `n` in this block pair."""
    nodes, row_counts = (
        np.concatenate([a.field(name), b.field(name)]) for name in ("node", "copies")
    )
    left, right = (
        grid_order.VectorBlock(
            to_matrix(x.field("vector")), to_matrix(x.field("coordinates"))
        )
        for x in (a, b)
    )
    right, right_offset = (left, 0) if nodes[0] == nodes[len(a)] else (right, len(a))
    degrees = np.zeros(len(nodes), np.int64)
    forest = SpanningForest()
    for rows, columns, is_match in grid_order.join(left, right, threshold):
        degrees[rows] += is_match @ row_counts[columns + right_offset]
        degrees[columns + right_offset] += row_counts[rows] @ is_match
        row_indices, column_indices = np.nonzero(is_match)
        forest.add(rows[row_indices], columns[column_indices] + right_offset)
    representatives, (members, roots), has_edges = (
        nodes.copy(),
        forest.links(),
        degrees > 0,
    )
    representatives[members] = nodes[roots]
    return pa.record_batch(
        [nodes[has_edges], representatives[has_edges], degrees[has_edges]],
        ["a", "b", "n"],
    )
