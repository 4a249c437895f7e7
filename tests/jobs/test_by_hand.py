"""Job tests on small synthetic inputs with hand-computed expected results."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fitloom.functions.arrow import arrow_schema
from fitloom.jobs.abalone import preparation as abalone
from fitloom.jobs.abalone import ring_models, site_lines
from fitloom.jobs.abalone.tables import RINGS_SPEC, SAMPLES
from fitloom.jobs.auctions import bad_buys
from fitloom.jobs.auctions import preparation as auctions
from fitloom.jobs.auctions import reports as auction_reports
from fitloom.jobs.auctions.tables import BAD_BUY_SPEC, PRICES, PURCHASES, STATE_TREES
from fitloom.jobs.cars import fuel_economy
from fitloom.jobs.cars import preparation as cars
from fitloom.jobs.cars.tables import CAR_SPECS, FUEL_ECONOMY_SPEC
from fitloom.jobs.patients import cost_model
from fitloom.jobs.patients import preparation as patients
from fitloom.jobs.patients.tables import (
    CATEGORICAL_COLUMNS,
    COST_SPEC,
    COST_MODELS,
    PATIENTS,
)
from tests.support.tables import assert_same_rows

CLEAN_PURCHASE = (
    dict.fromkeys(BAD_BUY_SPEC.features, 1)
    | dict.fromkeys(PRICES, "1")
    | {"transmission": "AUTO"}
)
DEFAULT_PATIENT = dict.fromkeys(COST_SPEC.measures, 1) | dict.fromkeys(
    CATEGORICAL_COLUMNS, "only"
)


@pytest.fixture
def given(tmp_path):
    """Return a function that writes an input table, filling unspecified columns from `defaults` or with null."""

    def write_table(table, columns, rows, defaults=()):
        records = [dict(defaults) | dict(zip(columns.split(), row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema(table.ddl)), table.path(tmp_path)
        )

    return write_table


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, *args: job(spark, str(tmp_path), *args)


def assert_rows(result_df, *expected):
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )


def test_class_weights_and_age_profile(given, run):
    rows = [
        (1, "TX", 0, 2),
        (2, "TX", 0, 2),
        (2, "TX", 0, 2),
        (3, "TX", 1, 2),
        (4, "TX", 9, 2),
        (5, "tx", 1, None),
    ]
    rows += [(6, None, 0, 3), (7, "TX", 1, 3, None)]
    given(
        PURCHASES, "refid vnst isbadbuy vehicleage transmission", rows, CLEAN_PURCHASE
    )
    good_buys = [(refid, "TX", 0, 1 / 6) for refid in (1, 2, 2)]
    assert_rows(
        run(auctions.class_weights),
        *good_buys,
        (3, "TX", 1, 0.5),
        (4, "TX", 9, 0.0),
        (5, "tx", 1, 0.5),
    )
    assert_rows(
        run(auction_reports.age_profile),
        (2, 5, 3, 1, 0.2),
        (3, 2, 1, 1, 0.5),
        (None, 1, 0, 1, 1.0),
    )


def test_root_splits(given, run):
    # Splitting on age puts half the good buys in a pure node with 1/4 of the total weight.
    # The other node holds the remaining 3/4, with a good-to-bad weight ratio of 1:2.
    rows = (
        [("TX", 0, 1)] * 7
        + [("TX", 0, 4)] * 7
        + [("TX", 1, 4)] * 3
        + [("FL", 0, age) for age in range(20)]
    )
    given(PURCHASES, "vnst isbadbuy vehicleage", rows, CLEAN_PURCHASE)
    assert_rows(
        run(bad_buys.root_splits),
        ("TX", "vehicleage", 2.5, 1 - 0.75 * (math.log2(3) - 2 / 3), 7, 10),
    )


def test_sql_scoring_with_stored_trees(given, run):
    nodes = [
        ("TX", 1, "vehicleage", 4.5, 0),
        ("TX", 2, None, None, 0),
        ("TX", 3, None, None, 1),
    ]
    given(STATE_TREES, " ".join(STATE_TREES.columns), nodes)
    rows = [
        ("A", "TX", 5, 1),
        ("A", "TX", 9, 0),
        ("A", "TX", 4, 1),
        ("A", "FL", 9, 1),
        ("B", "TX", None, 1),
    ]
    given(
        PURCHASES,
        "auction vnst vehicleage isbadbuy",
        [*rows, ("B", None, 9, 1)],
        CLEAN_PURCHASE,
    )
    assert_rows(run(bad_buys.flagged_by_auction), ("A", 4, 3, 2, 1), ("B", 2, 1, 0, 0))


def test_saturated_model_odds_match_count_ratios(given, run):
    odds_by_cell = {(0, "A", 0): 2, (1, "A", 0): 6, (0, "B", 0): 1, (0, "A", 1): 8}
    rows = [
        (*cell, label)
        for cell, n_bad in odds_by_cell.items()
        for label in [0] + [1] * n_bad
    ]
    given(PURCHASES, "vehicleage auction vehodo isbadbuy", rows)
    assert_rows(
        run(bad_buys.odds).selectExpr(
            "term", "odds_ratio", "std_error * std_error", "status"
        ),
        ("intercept", 2.0, 1 + 1 / 2, "ok"),
        ("vehicleage", 3.0, 2 + 1 / 2 + 1 / 6, "ok"),
        ("auction=B", 0.5, 2 + 1 / 2 + 1, "ok"),
        ("vehodo", 4.0, 2 + 1 / 2 + 1 / 8, "ok"),
    )


def test_complete_case_report_and_scaled_features(given, run):
    rows = [
        (1, "van", 2.0, 100),
        (2, "van", 6.0, 120),
        (3, "van", math.nan, 90),
        (4, "van", 9.0, 9, None),
        (5, None),
    ]
    given(
        CAR_SPECS,
        "car_id body_style bore horsepower highway_mpg",
        rows,
        dict.fromkeys(FUEL_ECONOMY_SPEC.measures, 1),
    )
    assert_rows(
        run(cars.complete_case_report),
        ("van", 4, 1, 0, 0, 0, 0, 1, 3, 2),
        (None, 1, 0, 0, 0, 0, 0, 0, 1, 1),
    )
    expected_scaled = (1, "van", 1.0, None, None, 10.0, None), (
        2,
        "van",
        3.0,
        None,
        None,
        12.0,
        None,
    )
    assert_rows(run(cars.scaled_features), *expected_scaled)


def test_sql_scoring_with_ridge_models(given, run):
    # Both makes have identical engine features, so each make's mean prediction is the overall mean for any penalty.
    engines = [tuple(int(n == feature) for feature in range(5)) for n in range(6)]
    rows = [
        (make, "van", mpg + 9 * engine[0], *engine)
        for make, mpg in (("a", 20), ("b", 26))
        for engine in engines
    ]
    given(
        CAR_SPECS,
        f"make body_style highway_mpg {' '.join(FUEL_ECONOMY_SPEC.predictors)}",
        [*rows, ("a", "bus", 1)],
    )
    assert_rows(run(fuel_economy.make_surplus), ("a", 7, 6, -3.0), ("b", 6, 6, 3.0))


def test_site_line_predictions_errors_and_coefficients(given, run):
    # The endpoints of site 7 give slope 2 and intercept 1; the middle point has an absolute residual of 3.
    rows = [
        (1, 7, 1, 1.0, 3.0),
        (2, 7, 1, 2.0, 2.0),
        (3, 7, 2, 3.0, 7.0),
        (4, 7, 2, 5.0, None),
        (5, 7, 2, None, 1.0),
    ]
    given(
        SAMPLES,
        "sample_id site_id region_no shell_weight rings",
        [*rows, (6, 8, 1, 1.0, 1.0)],
    )
    predictions = enumerate([3.0, 5.0, 7.0, 11.0, None], start=1)
    assert_rows(
        run(site_lines.score_samples),
        *((sample_id, 7, prediction, 1.0) for sample_id, prediction in predictions),
    )
    assert_rows(
        run(site_lines.region_errors), (1, 3, 2, -1.5, 1.5), (2, 3, 1, 0.0, 0.0)
    )
    assert_rows(run(site_lines.line_terms), (7, "intercept", 1.0), (7, "slope", 2.0))


def test_summary_handles_mixed_column_types(given, run):
    given(SAMPLES, "region_no sex", [(1, "M"), (1, "F"), (4, "M"), (None, None)])
    summary_df = run(abalone.summary)
    assert summary_df.count() == len(SAMPLES.columns)
    assert_rows(
        summary_df.filter("n_distinct > 0"),
        (
            2,
            "region_no",
            "int",
            4,
            1,
            2,
            "1",
            "4",
            "1",
            2.0,
            3.0,
            1.0,
            1.0,
            1.0,
            2.5,
            4.0,
        ),
        (4, "sex", "string", 4, 1, 2, "F", "M", "M", *[None] * 7),
    )


def test_high_cardinality_site_does_not_affect_other_sites(given, run):
    rows = [(1, f"sex {n}", 1.0, 1.0) for n in range(2_000)] + [
        (2, "F", float(n), 2.0 * n) for n in range(9)
    ]
    given(
        SAMPLES, "site_id sex length rings", rows, dict.fromkeys(RINGS_SPEC.measures, 1)
    )
    expected = (1, 2_000, 2_007, "too_few", None, None, None), (
        2,
        9,
        8,
        "ok",
        2,
        1.0,
        0.0,
    )
    assert_rows(run(ring_models.by_site), *expected)


def test_design_matrix_handles_high_cardinality_column(given, run):
    given(
        PATIENTS,
        "patientid race",
        [(n, f"{n:04d}") for n in range(2_100)],
        DEFAULT_PATIENT,
    )
    features = [1.0, 1.0, 0.0, 1.0] + [0.0] * 2_097 + [1.0] * 8
    assert_rows(
        run(patients.design_matrix).filter("patientid = 2"), (2, 1.0, features, 2_109)
    )


def test_registers_new_model_only_when_patient_data_changes(given, run, tmp_path):
    given(COST_MODELS, "model_id term", [(4, "intercept")])
    rows = [(20, 5.0), (30, 7.0), (40, 8.0)]
    for snapshot, latest_id in (
        (rows, 5),
        (rows[::-1], 5),
        (rows * 2, 6),
        (rows * 2, 6),
    ):
        given(PATIENTS, "age infection_cost", snapshot, DEFAULT_PATIENT)
        assert_rows(
            run(cost_model.register_new_model, tmp_path / "out").selectExpr(
                "max(model_id)"
            ),
            (latest_id,),
        )
