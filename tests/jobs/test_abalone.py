"""Tests for the abalone ring models, using per-group QR fits as the reference."""

import itertools
import math

import numpy as np

from fitloom.jobs.abalone import preparation, ring_models
from fitloom.jobs.abalone.tables import MEASURES, RINGS_SPEC
from tests.support import textbook
from tests.support.tables import assert_same_rows


def load_complete_samples(data):
    return textbook.complete(data.frame("FROM abalone_samples"), RINGS_SPEC)


def estimates(
    model: textbook.LeastSquaresModel | None, need_spare_rows: bool = False
) -> list[dict]:
    if model is None:
        return []
    coefficients = (
        {} if need_spare_rows and model.n <= len(model.terms) else model.estimates
    )
    return [
        {"term": term, "estimate": coefficients.get(term), "n": model.n}
        for term in model.terms
    ]


def expected_region_estimates(data) -> list[dict]:
    return [
        {"region_no": int(region)} | term
        for region, rows in load_complete_samples(data).groupby("region_no")
        for term in estimates(
            textbook.LeastSquaresModel(rows, RINGS_SPEC), need_spare_rows=True
        )
    ]


def zero_if_negligible(rmse: float) -> float:
    return rmse if rmse >= 1e-4 else 0.0


def test_whole_table_model_matches_reference(spark, data):
    assert_same_rows(
        ring_models.whole_table(spark, data.dir),
        estimates(textbook.fit_least_squares(load_complete_samples(data), RINGS_SPEC)),
    )


def test_region_models_match_separate_fits(spark, data):
    assert_same_rows(
        ring_models.by_region(spark, data.dir), expected_region_estimates(data)
    )


def test_site_models_match_separate_fits(spark, data):
    expected = []
    for site, rows in load_complete_samples(data).groupby("site_id"):
        model = textbook.LeastSquaresModel(rows, RINGS_SPEC)
        metrics = {
            "status": "ok",
            "n_estimated": len(model.kept),
            "r_square": model.r_square,
            "rmse": zero_if_negligible(model.rmse),
        }
        if model.n <= len(model.terms):
            metrics = dict.fromkeys(metrics) | {"status": "too_few"}
        expected.append(
            {"site_id": int(site), "n": model.n, "n_terms": len(model.terms)} | metrics
        )
    assert_same_rows(ring_models.by_site(spark, data.dir), expected)


def test_replicated_models_match_whole_table_fit(spark, data):
    terms = estimates(
        textbook.fit_least_squares(load_complete_samples(data), RINGS_SPEC)
    )
    assert_same_rows(
        ring_models.replicated(spark, data.dir),
        [{"distkey": k} | term for k in range(1, 65) for term in terms],
    )


def test_pooled_and_regional_rmse_match_row_level_residuals(spark, data):
    samples = load_complete_samples(data).dropna(subset="region_no")
    pooled_model = textbook.fit_least_squares(samples, RINGS_SPEC)
    expected = []
    for region, rows in samples.groupby("region_no"):
        regional_model = textbook.LeastSquaresModel(rows, RINGS_SPEC)
        rmse_pooled = zero_if_negligible(
            math.sqrt(np.mean(pooled_model.errors(rows) ** 2))
        )
        rmse_regional = (
            zero_if_negligible(regional_model.rmse)
            if regional_model.n > len(regional_model.terms)
            else None
        )
        error_ratio = (
            rmse_regional / rmse_pooled
            if rmse_regional is not None and rmse_pooled
            else None
        )
        expected.append(
            {
                "region_no": int(region),
                "n": regional_model.n,
                "rmse_pooled": rmse_pooled,
                "rmse_own": rmse_regional,
                "error_ratio": error_ratio,
            }
        )
    assert_same_rows(ring_models.pooled_against_regional(spark, data.dir), expected)


def test_bootstrap_intervals_match_refits_on_resampled_rows(spark, data):
    samples = load_complete_samples(data)
    full_model = textbook.fit_least_squares(samples, RINGS_SPEC)
    poisson_cdf = list(
        itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(20))
    )
    refits = []
    for replicate in range(1, 65):
        counts = np.searchsorted(
            poisson_cdf,
            [textbook.draw(replicate, sample_id) for sample_id in samples["sample_id"]],
            side="right",
        )
        if counts.sum():
            refits.append(
                textbook.LeastSquaresModel(
                    samples.iloc[np.repeat(range(len(samples)), counts)],
                    RINGS_SPEC,
                    full_model.levels,
                )
            )
    expected = []
    for term in full_model.terms if full_model else []:
        values = [
            refit.estimates[term] for refit in refits if refit.kept == full_model.terms
        ]
        ci_low, ci_high = (
            np.quantile(values, [0.025, 0.975]).tolist() if values else (None, None)
        )
        std_error = float(np.std(values, ddof=1)) if len(values) > 1 else None
        expected.append(
            {
                "term": term,
                "estimate": full_model.estimates.get(term),
                "n_replicates": len(values),
            }
            | {"boot_std_error": std_error, "ci_low": ci_low, "ci_high": ci_high}
        )
    assert_same_rows(ring_models.bootstrap_intervals(spark, data.dir), expected)


def test_pack_unpack_round_trip(spark, data):
    samples = data.rows(
        "SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY sample_id) AS row_no "
        "FROM abalone_samples WHERE site_id IS NOT NULL"
    )
    expected = [
        {"site_id": sample["site_id"], "row_no": sample["row_no"]}
        | {name: textbook.number(sample[name]) for name in MEASURES}
        for sample in samples
    ]
    assert_same_rows(
        preparation.unpack_measures(preparation.packed_matrices(spark, data.dir)),
        expected,
    )
