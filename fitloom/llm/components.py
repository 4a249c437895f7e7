"""Connected components of a graph stored as an edge list with two `bigint` columns, `a` and `b`."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from fitloom.plans.lineage import materialise_to_parquet

EDGE_SCHEMA = "a bigint, b bigint"
EDGES_PER_TASK = 1_000_000


class SpanningForest:
    """Accumulates edges within a task, compacting them to one edge from each node to its component's smallest node."""

    def __init__(self) -> None:
        self._links = [np.empty((2, 0), np.int64)]
        self._n_new = 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Add an edge between each `a[i]` and `b[i]`."""
        self._links.append(np.stack([a, b]))
        self._n_new += len(a)
        if self._n_new > max(EDGES_PER_TASK // 4, self._links[0].shape[1]):
            self.links()

    def links(self) -> np.ndarray:
        """Return a two-row array of non-root nodes and their roots. A root is the smallest node in its component."""
        nodes, endpoints = np.unique(
            np.concatenate(self._links, axis=1), return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
            endpoints = roots[endpoints]
        self._links, self._n_new = [
            np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
        ], 0
        return self._links[0]


def connected_components(
    links: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `component`, identified by a representative node. Omitted nodes represent themselves.

    Each round contracts every node into the lowest-hash node among itself and its neighbours (Łącki et al., 2018).
    This takes logarithmically many rounds even on long chains, and high-degree nodes are partially aggregated before
    the shuffle. Once at most `edges_per_task` edges remain, they are processed in a single task.
    """
    links = materialise_to_parquet(_deduplicate_edges(links), "links")
    mappings = []
    while links.count() > edges_per_task:
        mappings.append(
            materialise_to_parquet(
                _select_representatives(links, len(mappings)), "leaders"
            )
        )
        links = materialise_to_parquet(
            _deduplicate_edges(
                relabel(relabel(links, "a", mappings[-1]), "b", mappings[-1])
            ),
            "links",
        )
    components = materialise_to_parquet(
        links.groupBy(lit(True)).applyInArrow(
            _compute_local_components, "node bigint, component bigint"
        ),
        "components",
    )
    for mapping in reversed(mappings):
        components = materialise_to_parquet(
            relabel(mapping, "component", components), "components"
        )
    return components


def relabel(df: DataFrame, col_name: str, components: DataFrame) -> DataFrame:
    """Replace the node IDs in `col_name` with their component IDs."""
    mapping = components.select(
        col("node").alias(col_name), col("component").alias("_component")
    )
    return (
        df.join(mapping, col_name, "left")
        .withColumn(col_name, coalesce("_component", col_name))
        .select(df.columns)
    )


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    return (
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_representatives(links: DataFrame, iteration: int) -> DataFrame:
    candidates = links.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    return candidates.groupBy("node").agg(
        expr(f"min_by(choice, xxhash64({iteration}, choice)) AS component")
    )


def _compute_local_components(links: pa.Table) -> pa.Table:
    forest = SpanningForest()
    forest.add(links["a"].to_numpy(), links["b"].to_numpy())
    return pa.table([*map(np.ascontiguousarray, forest.links())], ["node", "component"])
