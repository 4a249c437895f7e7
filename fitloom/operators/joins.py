"""Lookup joins against per-group statistics and models, merges and upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from fitloom.functions.sql_text import and_conditions, column_list_sql, quoted
from fitloom.plans.lineage import (
    checkpoint_with_metrics,
    materialise_small_result,
    checkpoint_and_check_size,
)

HOT_GROUP_ROWS = 250_000
# Each key sets four bits in one 64-bit word. At four keys per word, the false positive rate is about 1 in 200.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = 2**20

GroupedQuery = Callable[[DataFrame, Sequence[str]], DataFrame]


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`, treating nulls as equal, as `groupBy` does."""
    right_keys = {key: f"_right_key{position}" for position, key in enumerate(keys)}
    condition = and_conditions(
        f"{quoted(key)} <=> {alias}" for key, alias in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row per group, using join type `how`.

    The size of `lookup_df` is checked first. If small, it is broadcast, so `df` is not shuffled and skew has no
    cost. Otherwise the join shuffles and adaptive query execution splits skewed partitions. If `by` is empty,
    the whole table is one group and `lookup_df` must have at most one row.
    """
    lookup_df, is_small = checkpoint_and_check_size(lookup_df)
    return join_per_group(
        df, broadcast(lookup_df) if by and is_small else lookup_df, by, how
    )


def join_per_group(
    df: DataFrame, lookup_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `lookup_join` but skip the size check, for a `df` that also has one row per group."""
    if by:
        return null_safe_join(df, lookup_df, by, how)
    joined = df.withColumn("_only", lookup_df.selectExpr("struct(*)").scalar())
    if how != "left":
        joined = joined.filter(
            "_only IS NULL" if how == "left_anti" else "_only IS NOT NULL"
        )
    return (
        joined.selectExpr("* EXCEPT (_only)", "_only.*")
        if how in ("inner", "left")
        else joined.drop("_only")
    )


def count_rows_per_group(
    df: DataFrame, by: Sequence[str], name: str = "group_rows"
) -> DataFrame:
    """Count the rows in each group."""
    return df.groupBy(*by).agg(expr(f"count(*) AS {quoted(name)}"))


def find_large_groups(
    df: DataFrame, by: Sequence[str], more_than: int, name: str = "group_rows"
) -> DataFrame:
    """Return the keys and row counts of groups with strictly more than `more_than` rows."""
    return count_rows_per_group(df, by, name).filter(f"{quoted(name)} > {more_than}")


def dispatch_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    max_rows: int,
    single_task_query: GroupedQuery,
    distributed_query: GroupedQuery,
) -> DataFrame:
    """Run `single_task_query` on groups of up to `max_rows` rows and the equivalent `distributed_query` on the rest."""
    large_groups = materialise_small_result(
        find_large_groups(df, by, max_rows).select(*by)
    )
    if large_groups.isEmpty():
        return single_task_query(df, by)
    regular_df, skewed_df = (
        lookup_join(df, large_groups, by, how) for how in ("left_anti", "left_semi")
    )
    return single_task_query(regular_df, by).unionByName(
        distributed_query(skewed_df, by)
    )


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Inner join two DataFrames, adding `suffixes` to overlapping non-key columns. Null keys never match."""
    overlapping = (
        {name.lower() for name in left.columns}
        & {name.lower() for name in right.columns}
    ) - {key.lower() for key in on}
    left, right = (
        side.withColumnsRenamed(
            {
                name: name + suffix
                for name in side.columns
                if name.lower() in overlapping
            }
        )
        for side, suffix in zip((left, right), suffixes)
    )
    return left.join(right, list(on))


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `keys` may be in `keys_df` and rows whose keys definitely are not. Nulls match.

    Rows are probed against a broadcast, blocked Bloom filter (Putze, Sanders and Singler 2007), so `df` is not
    shuffled. The filter size is capped, so false positives increase beyond a few million keys, but there are no
    false negatives.
    """
    dtypes = (side.select(*map(quoted, keys)).dtypes for side in (df, keys_df))
    # Equal values may hash differently if their types differ or they use a collation.
    hash_keys = [
        key
        for key, (_, left), (_, right) in zip(keys, *dtypes)
        if left == right and "collate" not in left
    ]
    digest = expr(f"xxhash64({', '.join(['0', *map(quoted, hash_keys)])}) AS _digest")
    digests_df, metrics = checkpoint_with_metrics(
        keys_df.select(digest), n_keys="count(*)"
    )

    n_words = min(metrics["n_keys"] // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
    word_index = f"pmod(shiftright(_digest, {6 * _BITS_PER_KEY}), {n_words})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {6 * bit}) & 63))"
        for bit in range(_BITS_PER_KEY)
    )
    bloom_filter = digests_df.groupBy(expr(f"{word_index} AS _word_no")).agg(
        expr(f"bit_or({bitmask}) AS _word")
    )
    probed_df = df.select("*", digest).join(
        broadcast(bloom_filter), expr(f"{word_index} = _word_no"), "left"
    )
    may_match = expr(f"(({bitmask}) & ~coalesce(_word, 0L)) = 0")
    return tuple(
        probed_df.filter(cond).drop("_digest", "_word_no", "_word")
        for cond in (may_match, ~may_match)
    )


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on `key`, assuming that rows with the same key are identical.

    Counting uses only the key column, and only potential duplicates are shuffled. `df` is read several times, so it
    should be a stored table or a checkpoint.
    """
    candidates, unique = prefilter_by_keys(
        df, find_large_groups(df, [quoted(key)], more_than=1, name="_n_copies"), [key]
    )
    row_number = (
        f"row_number() OVER (PARTITION BY {quoted(key)} ORDER BY {quoted(key)})"
    )
    return unique.unionByName(
        candidates.withColumn("_copy", expr(row_number))
        .filter("_copy = 1")
        .drop("_copy")
    )


def get_latest_per_key(
    changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, without the `order_by` columns.

    Unlike a window function, this partially aggregates before the shuffle.
    """
    value_columns = [name for name in changes.columns if name not in (*keys, *order_by)]
    latest = expr(
        f"max_by(struct({column_list_sql(value_columns)}), struct({column_list_sql(order_by)})) AS _latest"
    )
    return changes.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `changes` into `target`, replacing rows with matching keys and inserting rows with new keys.

    If there are too many changed keys to broadcast, only target rows that may match are shuffled. Both inputs are
    then read twice, so they should be stored tables or checkpoints.
    """
    changed_keys, is_small = checkpoint_and_check_size(changes.select(*keys))
    if is_small:
        return lookup_join(target, changed_keys, keys, "left_anti").unionByName(changes)
    candidates, unchanged = prefilter_by_keys(target, changed_keys, keys)
    return unchanged.unionByName(
        lookup_join(candidates, changed_keys, keys, "left_anti")
    ).unionByName(changes)
