"""Table schemas, feed format and validation rules for auction purchases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fitloom.functions.sql_text import and_conditions
from fitloom.functions.values import try_cast_strict, round_to_int
from fitloom.models.trees.spec import ClassifierSpec
from fitloom.plans.execution import evaluate_once
from fitloom.sources.delimited import LineFormat
from fitloom.sources.tables import InputTable

# Market price columns, which arrive as strings. The fourth name is misspelt in the source data.
PRICES = (
    "mmracquisitionauctionaverageprice",
    "mmracquisitionauctioncleanprice",
    "mmracquisitionretailaverageprice",
    "mmracquisitonretailcleanprice",
    "mmrcurrentauctionaverageprice",
    "mmrcurrentauctioncleanprice",
    "mmrcurrentretailaverageprice",
    "mmrcurrentretailcleanprice",
)

PURCHASES = InputTable(
    "auction_purchases",
    {
        "refid": "bigint",
        "isbadbuy": "int",
        "purchdate": "timestamp_ntz",
        "auction": "string",
        **dict.fromkeys(("vehyear", "vehicleage"), "int"),
        **dict.fromkeys(
            (
                "make",
                "model",
                "trim",
                "submodel",
                "color",
                "transmission",
                "wheeltypeid",
                "wheeltype",
            ),
            "string",
        ),
        "vehodo": "int",
        **dict.fromkeys(
            (
                "nationality",
                "size",
                "topthreeamericanname",
                *PRICES,
                "primeunit",
                "aucguart",
            ),
            "string",
        ),
        "byrno": "bigint",
        "vnzip1": "int",
        "vnst": "string",
        "vehbcost": "double",
        **dict.fromkeys(("isonlinesale", "warrantycost"), "int"),
    },
)
STATE_TREES = InputTable(
    "state_tree_nodes",
    {
        "vnst": "string",
        "node_no": "bigint",
        "feature": "string",
        "threshold": "double",
        "node_class": "int",
    },
)
AUCTION_FEED = "auctions"
AUCTION_LINE_FORMAT = LineFormat(PURCHASES.columns, header=True, quoting=True)

BY_STATE = ("vnst",)
BAD_BUY_SPEC = ClassifierSpec(
    "isbadbuy",
    (
        "vehyear",
        "vehicleage",
        "vehodo",
        *PRICES,
        "vehbcost",
        "isonlinesale",
        "warrantycost",
    ),
    classes=(0, 1),
)
REQUIRED_COLUMNS = ("transmission", *PRICES)


def with_integer_prices(purchases: DataFrame) -> DataFrame:
    """Cast the price columns to integers. Non-integer strings, such as "NULL", become null."""
    return evaluate_once(
        purchases, {column: try_cast_strict(column, "int") for column in PRICES}
    )


def filter_valid_purchases(purchases: DataFrame) -> DataFrame:
    """Cast prices to integers and keep the purchases whose transmission and eight prices are all non-null."""
    return with_integer_prices(purchases).filter(
        and_conditions(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS)
    )


def with_tree_features(clean_purchases: DataFrame) -> DataFrame:
    """Round `vehbcost` in the clean purchases so that every bad-buy tree feature is an integer."""
    return clean_purchases.withColumn("vehbcost", expr(round_to_int("vehbcost")))
