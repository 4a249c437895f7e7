"""Cross-validation and bootstrap intervals for least squares, each computed in one pass over the data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.draws import DEFAULT_SEED
from fitloom.functions.values import safe_divide
from fitloom.models.least_squares import explode_terms, solve_least_squares
from fitloom.models.linear_scoring import compute_cell_errors
from fitloom.models.moments import compute_moments
from fitloom.models.spec import ModelSpec
from fitloom.operators.sampling import assign_folds, bootstrap, replicate_rows
from fitloom.plans.execution import run_concurrently, repartition_small_input
from fitloom.sources.tables import create_local_dataframe


def cross_validate(
    df: DataFrame, spec: ModelSpec, key: str, n_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run k-fold cross-validation and return `n_train`, `n_test`, `n_scored`, `rmse` and `r_square` per `fold_no`.

    Rows are aggregated once, by fold, and both the training sets and the test errors are derived from
    those cells. Rows with a category level unseen in training are not scored.
    """
    cells = compute_moments(
        assign_folds(spec.complete_cases(df), key, n_folds, seed), spec, ["fold_no"]
    )
    train_cells = replicate_rows(
        cells.withColumnRenamed("fold_no", "_own"), n_folds, "fold_no"
    ).filter("fold_no != _own")
    errors = compute_cell_errors(
        cells, solve_least_squares(train_cells, spec, ["fold_no"]), spec, ["fold_no"]
    ).selectExpr(
        "fold_no",
        "n",
        "squared_error",
        "if(squared_error IS NULL, 0, n) AS scored",
        "if(scored > 0, element_at(scatter, -1), NULL) AS within",
        "if(scored > 0, element_at(means, -1), NULL) AS mean",
    )
    # The total sum of squares is within-cell plus between-cell scatter. Cell means are shifted by the fold's minimum.
    shifted = errors.withColumn(
        "offset", expr("mean - min(mean) OVER (PARTITION BY fold_no)")
    )
    total_ss_expr = "sum(within + scored * offset * offset) - try_divide(pow(sum(scored * offset), 2), sum(scored))"
    all_folds = create_local_dataframe(
        df.sparkSession,
        [(k + 1, 0, 0) for k in range(n_folds)],
        "fold_no int, n long, scored long",
    )
    fold_metrics = (
        shifted.unionByName(all_folds, allowMissingColumns=True)
        .groupBy("fold_no")
        .agg(
            expr("sum(n) AS n_test"),
            expr("sum(scored) AS n_scored"),
            expr(f"sqrt({safe_divide('sum(squared_error)', 'sum(scored)')}) AS rmse"),
            expr(f"1 - {safe_divide('sum(squared_error)', total_ss_expr)} AS r_square"),
        )
    )
    return fold_metrics.selectExpr(
        "fold_no", "sum(n_test) OVER () - n_test AS n_train", "* EXCEPT (fold_no)"
    )


def bootstrap_intervals(
    df: DataFrame,
    spec: ModelSpec,
    key: str,
    replicates: int,
    confidence: float = 0.95,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each term's full-sample `estimate` and its bootstrap `boot_std_error`, `ci_low` and `ci_high`.

    Each replicate weights the rows by Poisson counts instead of copying them. A replicate is used only if every
    term of the full model can be estimated from it; `n_replicates` reports how many were used.
    """
    complete_df = spec.complete_cases(df).select(key, *spec.columns)
    resampled_df = bootstrap(
        repartition_small_input(complete_df), key, replicates, seed=seed, portable=True
    )
    full_cells, replicate_cells = run_concurrently(
        df.sparkSession,
        lambda: compute_moments(complete_df, spec),
        lambda: compute_moments(resampled_df, spec, ["sample_no"], "times_drawn"),
    )
    cells = replicate_cells.unionByName(full_cells, allowMissingColumns=True)
    models = solve_least_squares(cells, spec, ["sample_no"]).withColumn(
        "_usable", expr("n_estimated = max(n_terms) OVER ()")
    )
    replicate_estimate = "if(sample_no IS NOT NULL AND _usable, estimate, NULL)"
    tail_probability = (1 - confidence) / 2
    return (
        explode_terms(models)
        .groupBy("term")
        .agg(
            expr("max(if(sample_no IS NULL, estimate, NULL)) AS estimate"),
            expr(f"int(count({replicate_estimate})) AS n_replicates"),
            expr(f"stddev_samp({replicate_estimate}) AS boot_std_error"),
            expr(f"percentile({replicate_estimate}, {tail_probability}D) AS ci_low"),
            expr(
                f"percentile({replicate_estimate}, {1 - tail_probability}D) AS ci_high"
            ),
        )
    )
