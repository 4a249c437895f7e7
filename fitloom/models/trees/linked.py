"""Array-based forests for vectorised traversal, and their distribution to executors.

Input rows are never shuffled. Forests that fit in a task's memory are broadcast. Larger ones are written to Parquet in
traversal order; each executor fetches the files once, and tasks stream them for each block of rows. A tree is read as
one or more *parts* of consecutive nodes, so not even a single tree has to fit in memory.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fitloom.functions.arrow import arrow_schema, iter_key_groups
from fitloom.functions.sql_text import quoted
from fitloom.models.trees.spec import feature_position_expr, get_max_rows_per_task
from fitloom.operators.placement import sort_globally
from fitloom.plans.lineage import materialise_to_parquet

MAX_NODES_PER_TASK_SETTING = "spark.fitloom.trees.maxNodesPerTask"
# Each node takes 28 bytes in the array representation.
DEFAULT_MAX_NODES_PER_TASK = 2_000_000
# Finished rows loop on their terminal node, which is cheaper than filtering them out after every step.
_STEPS_PER_PASS = 4
_CACHE_BLOCK_ROWS = 10_000

Tree = tuple[int, Iterator[SimpleNamespace]]


class Forests:
    """Executor-side access to the forests in `nodes`, identified by `keys`. Trees without a root are skipped."""

    def __init__(
        self, nodes: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
    ):
        spark = nodes.sparkSession
        sort_keys = [*keys, "tree_no", "node_no"]
        feature_expr = (
            f"smallint(coalesce({feature_position_expr(features)}, -1)) AS tested"
        )
        encoded = nodes.filter("node_no >= 1").selectExpr(
            *map(quoted, sort_keys), feature_expr, "threshold", "node_class"
        )
        n_nodes, self.classes = encoded.selectExpr(
            "count(*)", "sort_array(collect_set(node_class))"
        ).first()
        self._keys = list(keys)
        self._task_rows = get_max_rows_per_task(spark, features)
        self._task_nodes = max(
            1,
            int(
                spark.conf.get(
                    MAX_NODES_PER_TASK_SETTING, str(DEFAULT_MAX_NODES_PER_TASK)
                )
            ),
        )
        self._broadcast, self._file_names = None, []
        if n_nodes <= self._task_nodes:
            sorted_nodes = (
                encoded.toArrow()
                .sort_by([(name, "ascending") for name in sort_keys])
                .combine_chunks()
            )
            self._broadcast = spark.sparkContext.broadcast(
                [*self._link(sorted_nodes.to_batches())]
            )
        else:
            for file in sorted(
                materialise_to_parquet(
                    sort_globally(encoded, sort_keys), "forest"
                ).inputFiles()
            ):
                spark.sparkContext.addFile(file)
                self._file_names.append(file.rpartition("/")[2])

    def __iter__(self) -> Iterator[tuple[tuple, Iterator[Tree]]]:
        """Yield each forest's key values and trees. Without keys, yield exactly one forest, even if it is empty."""
        files = (pq.ParquetFile(SparkFiles.get(name)) for name in self._file_names)
        batches = (
            batch
            for file in files
            for batch in file.iter_batches(self._task_nodes, use_threads=False)
        )
        parts = self._broadcast.value if self._broadcast else self._link(batches)
        for key, forest_parts in (
            groupby(parts, attrgetter("key")) if self._keys else [((), parts)]
        ):
            yield key, groupby(forest_parts, attrgetter("tree_no"))

    def map_blocks(
        self,
        df: DataFrame,
        func: Callable[[pa.RecordBatch], Iterable[list]],
        schema: StructType | str,
        vectors_per_row: int = 1,
    ) -> DataFrame:
        """Apply `func` to each block of `df` and return the columns it yields as a DataFrame.

        Streamed forests use larger blocks to amortise the cost of rereading the trees.
        """
        output_schema, block_size = arrow_schema(schema), max(
            1, self._task_rows // vectors_per_row
        )
        block_size = (
            min(block_size, _CACHE_BLOCK_ROWS) if self._broadcast else block_size
        )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _rebatch(batches, block_size):
                yield from (
                    pa.record_batch(columns, output_schema.names).cast(output_schema)
                    for columns in func(block)
                )

        return df.mapInArrow(process_partition, schema)

    def _link(self, batches: Iterable[pa.RecordBatch]) -> Iterator[SimpleNamespace]:
        last_root_key = None
        position_type = np.min_scalar_type(len(self.classes))
        for batch in batches:
            for tree_key, rows in iter_key_groups(batch, [*self._keys, "tree_no"]):
                node_no, feature_indices, thresholds, node_class = map(
                    np.asarray, batch[rows].columns[-4:]
                )
                if node_no[0] == 1 or tree_key == last_root_key:
                    last_root_key = tree_key
                    yield SimpleNamespace(
                        key=tree_key[:-1],
                        tree_no=tree_key[-1],
                        node_no=node_no,
                        splits=feature_indices >= 0,
                        tested=np.maximum(feature_indices, 0),
                        thresholds=thresholds,
                        children=_get_child_positions(node_no, feature_indices >= 0),
                        class_of=np.searchsorted(self.classes, node_class).astype(
                            position_type
                        ),
                    )


def find_terminal_nodes(
    parts: Iterator[SimpleNamespace], x: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse one tree and return the terminal node number and class index for each selected row of `x`."""
    part = next(parts)
    positions = _traverse_tree(part, x, row_indices, np.zeros(len(row_indices), int))
    active = np.arange(len(row_indices))
    node_no = part.node_no.take(positions)
    class_indices = part.class_of.take(positions)
    next_node_no = np.zeros(len(row_indices), int)
    for next_part in parts:
        values = x[row_indices[active], part.tested[positions]]
        next_node_no[active] = (
            2 * node_no[active] + (values > part.thresholds[positions])
        ) * (part.splits[positions] & ~np.isnan(values))
        part, (start_positions, exists) = next_part, _find(
            next_part.node_no, next_node_no
        )
        active = np.flatnonzero(exists)
        positions = _traverse_tree(
            part, x, row_indices[active], start_positions[active]
        )
        node_no[active], class_indices[active] = (
            part.node_no[positions],
            part.class_of[positions],
        )
    return node_no, class_indices


def _traverse_tree(
    part: SimpleNamespace, x: np.ndarray, row_indices: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the last node position that each row reaches within `part`, starting from `positions`."""
    final_positions = np.empty(len(row_indices), int)
    active = np.arange(len(row_indices))
    row_offsets = row_indices * x.shape[1]
    while len(active):
        for _ in range(_STEPS_PER_PASS):
            previous_positions = positions
            values = x.take(row_offsets + part.tested.take(positions))
            positions = part.children.take(
                positions + positions + (values > part.thresholds.take(positions))
            ).astype(int)
            if x.dtype.kind == "f":
                np.copyto(positions, previous_positions, where=np.isnan(values))
        final_positions[active] = positions
        moved = np.flatnonzero(positions != previous_positions)
        active = active.take(moved)
        row_offsets = row_offsets.take(moved)
        positions = positions.take(moved)
    return final_positions


def _get_child_positions(node_no: np.ndarray, is_split: np.ndarray) -> np.ndarray:
    """Return interleaved left and right child positions, using the node's own position for a leaf or missing child."""
    positions, exists = _find(node_no, 2 * node_no[:, None] + [0, 1])
    return (
        np.where(
            is_split[:, None] & exists, positions, np.arange(len(node_no))[:, None]
        )
        .astype(np.int32)
        .ravel()
    )


def _find(node_no: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(np.searchsorted(node_no, targets), len(node_no) - 1)
    return positions, node_no[positions] == targets


def _rebatch(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split large batches and concatenate small ones into batches of at most `max_rows` rows."""
    buffer = []
    for chunk in (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    ):
        if sum(map(len, buffer)) + len(chunk) > max_rows:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(chunk)
    if buffer:
        yield pa.concat_batches(buffer)
