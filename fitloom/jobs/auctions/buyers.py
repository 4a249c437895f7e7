"""Per-buyer analyses. Buyer cardinality grows with the table, and the data may be heavily skewed toward one buyer."""

from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.values import is_finite
from fitloom.jobs import job
from fitloom.jobs.auctions.tables import PRICES, PURCHASES, filter_valid_purchases
from fitloom.models.fixed_effects import fit_fixed_effects
from fitloom.models.spec import ModelSpec
from fitloom.operators.folding import Fold, fold_by_group

COST_SLOPES = {
    "slope_age": "vehicleage",
    "slope_odo": "vehodo",
    "slope_price": PRICES[0],
}
# Weight of the latest purchase in the exponential moving average of cost.
SMOOTHING_FACTOR = 0.1


@job
def cost_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress cost on age, mileage and market price with buyer fixed effects to show which buyers overpay."""
    spec = ModelSpec("vehbcost", tuple(COST_SLOPES.values()))
    effects = fit_fixed_effects(
        filter_valid_purchases(PURCHASES.read(spark, data_dir)), spec, "byrno"
    )
    return effects.selectExpr(
        "byrno",
        "n",
        "intercept",
        *(f"slopes.{column} AS {alias}" for alias, column in COST_SLOPES.items()),
    )


@job
def purchase_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's exponentially smoothed cost and longest run of bad buys, in `refid` order."""
    purchases = PURCHASES.read(spark, data_dir).filter(
        f"byrno IS NOT NULL AND {is_finite('vehbcost')}"
    )
    return fold_by_group(
        purchases.select("byrno", "refid", "vehbcost", "isbadbuy"),
        ["byrno"],
        ["refid"],
        HISTORY_AGGREGATOR,
    )


def _empty_history() -> SimpleNamespace:
    """Create an empty accumulator. The first cost and the opening and closing runs are needed to merge partial results."""
    return SimpleNamespace(
        n=0,
        first_cost=None,
        smoothed_cost=None,
        opening_run=0,
        closing_run=0,
        longest_run=0,
    )


def _add_purchase(history: SimpleNamespace, purchase: tuple) -> SimpleNamespace:
    if history.n == 0:
        history.first_cost = history.smoothed_cost = purchase.vehbcost
    else:
        history.smoothed_cost = (
            1 - SMOOTHING_FACTOR
        ) * history.smoothed_cost + SMOOTHING_FACTOR * purchase.vehbcost
    history.n += 1
    if purchase.isbadbuy == 1:
        history.closing_run += 1
        history.longest_run = max(history.longest_run, history.closing_run)
        if history.closing_run == history.n:
            history.opening_run = history.n
    else:
        history.closing_run = 0
    return history


def _add_purchases(history: SimpleNamespace, purchases: tuple) -> SimpleNamespace:
    costs = purchases.vehbcost
    weights = (1 - SMOOTHING_FACTOR) ** np.arange(len(costs))[::-1]
    weights[1:] *= SMOOTHING_FACTOR
    run_lengths = (
        np.diff(
            np.flatnonzero(np.concatenate([[True], purchases.isbadbuy != 1, [True]]))
        )
        - 1
    ).tolist()
    batch_history = SimpleNamespace(
        n=len(costs),
        first_cost=costs[0],
        smoothed_cost=weights @ costs,
        opening_run=run_lengths[0],
        closing_run=run_lengths[-1],
        longest_run=max(run_lengths),
    )
    return _merge_histories(history, batch_history) if history.n else batch_history


def _merge_histories(
    earlier: SimpleNamespace, later: SimpleNamespace
) -> SimpleNamespace:
    smoothing_correction = (1 - SMOOTHING_FACTOR) ** later.n * (
        earlier.smoothed_cost - later.first_cost
    )
    return SimpleNamespace(
        n=earlier.n + later.n,
        first_cost=earlier.first_cost,
        smoothed_cost=later.smoothed_cost + smoothing_correction,
        opening_run=earlier.opening_run
        + (later.opening_run if earlier.opening_run == earlier.n else 0),
        closing_run=later.closing_run
        + (earlier.closing_run if later.closing_run == later.n else 0),
        longest_run=max(
            earlier.longest_run,
            later.longest_run,
            earlier.closing_run + later.opening_run,
        ),
    )


HISTORY_AGGREGATOR = Fold(
    start=_empty_history,
    step=_add_purchase,
    step_many=_add_purchases,
    merge=_merge_histories,
    finish=lambda history: (history.n, history.smoothed_cost, history.longest_run),
    schema="n bigint, smoothed_cost double, longest_bad_run bigint",
)
