"""Deterministic splitting, shuffling, replication and bootstrap sampling.

Randomness comes from a hash of each row's `key`, which should be unique, so assignments are reproducible
across runs and clusters.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from fitloom.functions.draws import (
    DEFAULT_SEED,
    fast_draw,
    poisson_inverse_cdf,
    portable_draw,
)
from fitloom.functions.sql_text import literal, column_list_sql, quoted
from fitloom.operators.ordering import number_rows
from fitloom.plans.execution import evaluate_once, get_parallelism
from fitloom.plans.lineage import materialise_small_result

SPLIT_NAMES = ("train", "test")
_SLICES_PER_TASK = 4


def random_split(
    df: DataFrame, key: str, train_fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `draw` and `split_name`. Rows are assigned independently, so the split proportions are approximate."""
    draws_df = evaluate_once(df, {"draw": portable_draw(quoted(key), seed=seed)})
    return draws_df.selectExpr(
        "*",
        f"if(draw < {literal(float(train_fraction))}, 'train', 'test') AS split_name",
    )


def assign_folds(
    df: DataFrame, key: str, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each row a random `fold_no` from 1 to `num_folds`."""
    return evaluate_once(
        df,
        {
            "fold_no": f"int(floor({num_folds} * {portable_draw(quoted(key), seed=seed)})) + 1"
        },
    )


def number_rows_randomly(
    df: DataFrame, key: str, by: Sequence[str] = (), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Number each group's rows in random order, adding `row_no` and `group_rows`."""
    draws_df = evaluate_once(df, {"_draw": portable_draw(quoted(key), seed=seed)})
    num_slices = _SLICES_PER_TASK * get_parallelism(df.sparkSession)
    return number_rows(
        draws_df, ["_draw", key], by, slice_by=f"floor(_draw * {num_slices})"
    ).drop("_draw")


def stratified_split(
    df: DataFrame,
    key: str,
    strata: Sequence[str],
    train_fraction: float,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `class_rank`, `class_size` and `split_name`, with exactly floor(fraction * size) train rows per stratum."""
    fraction = Fraction(train_fraction).limit_denominator(10_000)
    ranked_df = number_rows_randomly(df, key, strata, seed)
    return ranked_df.withColumnsRenamed(
        {"row_no": "class_rank", "group_rows": "class_size"}
    ).selectExpr(
        "*",
        f"if({fraction.denominator} * class_rank <= {fraction.numerator} * class_size, 'train', 'test') AS split_name",
    )


def cross_join_splits(df: DataFrame) -> DataFrame:
    """Repeat each row once per `split_name`, so that reports can include empty splits."""
    return df.selectExpr("*", f"explode({literal(SPLIT_NAMES)}) AS split_name")


def with_random_neighbour(
    df: DataFrame, key: str, columns: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a `neighbour` struct with `columns` from the next row in random order, wrapping around at the end.

    Every row is a neighbour exactly once, so selecting a column from `neighbour` gives a permutation of it.
    """
    numbered_df = number_rows_randomly(df, key, seed=seed)
    neighbours_df = numbered_df.selectExpr(
        "if(row_no = 1, group_rows, row_no - 1) AS row_no",
        f"struct({column_list_sql(columns)}) AS neighbour",
    )
    return numbered_df.join(neighbours_df.hint("merge"), "row_no").drop(
        "row_no", "group_rows"
    )


def replicate_rows(df: DataFrame, num_copies: int, index_col: str) -> DataFrame:
    """Repeat each row `num_copies` times, adding the 1-based copy number as `index_col`."""
    if num_copies < 1:
        raise ValueError("at least one copy is needed")
    return df.selectExpr(
        f"explode(sequence(1, {num_copies})) AS {quoted(index_col)}", "*"
    )


def cross_join_variants(
    df: DataFrame, variants_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cross join `df` with a table of variants, such as stored models.

    A small table is collected into an array and exploded per row. One too large to broadcast is joined on row number.
    """
    variants_df = materialise_small_result(variants_df)
    if variants_df.isLocal():
        with_variants_df = df.withColumn(
            "_variants", variants_df.selectExpr("collect_list(struct(*))").scalar()
        )
        return with_variants_df.selectExpr(
            *map(quoted, df.columns), "inline(_variants)"
        )
    numbered_df = (
        number_rows(variants_df, keys)
        .drop("group_rows")
        .withColumnRenamed("row_no", "_variant")
    )
    return (
        replicate_rows(df, max(variants_df.count(), 1), "_variant")
        .join(numbered_df, "_variant")
        .drop("_variant")
    )


def bootstrap_draw_expr(
    key: str, sample_no: str, seed: int = DEFAULT_SEED, portable: bool = False
) -> str:
    """Return SQL for the uniform draw that determines how many times a row appears in a bootstrap sample."""
    return (portable_draw if portable else fast_draw)(sample_no, key, seed=seed)


def bootstrap(
    df: DataFrame,
    key: str,
    samples: int,
    fraction: float = 1.0,
    sample_col: str = "sample_no",
    seed: int = DEFAULT_SEED,
    portable: bool = False,
) -> DataFrame:
    """Draw independent samples with replacement, returning each sampled row once per sample with `times_drawn`.

    Counts are Poisson distributed with mean `fraction`, so rows are sampled independently and no shuffle is needed.
    """
    replicated_df = replicate_rows(df, samples, sample_col)
    draws_df = replicated_df.selectExpr(
        "*",
        f"{bootstrap_draw_expr(quoted(key), quoted(sample_col), seed, portable)} AS _draw",
    )
    return (
        evaluate_once(draws_df, {"times_drawn": poisson_inverse_cdf("_draw", fraction)})
        .filter("times_drawn > 0")
        .drop("_draw")
    )
