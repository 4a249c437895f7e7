"""Table schema, feed format and model specification for the car data."""

from fitloom.models.spec import ModelSpec
from fitloom.sources.delimited import LineFormat
from fitloom.sources.tables import InputTable

_ATTRIBUTES = {
    **dict.fromkeys(("symboling", "normalized_losses"), "int"),
    **dict.fromkeys(
        (
            "make",
            "fuel_type",
            "aspiration",
            "num_of_doors",
            "body_style",
            "drive_wheels",
            "engine_location",
        ),
        "string",
    ),
    **dict.fromkeys(
        ("wheel_base", "length", "width", "height", "curb_weight"), "double"
    ),
    **dict.fromkeys(("engine_type", "num_of_cylinders"), "string"),
    "engine_size": "int",
    "fuel_system": "string",
    **dict.fromkeys(("bore", "stroke", "compression_ratio"), "double"),
    **dict.fromkeys(
        ("horsepower", "peak_rpm", "city_mpg", "highway_mpg", "price"), "int"
    ),
}

CAR_SPECS = InputTable("car_specs", {"car_id": "bigint", **_ATTRIBUTES})
CAR_FEED = "cars"
CAR_LINE_FORMAT = LineFormat(_ATTRIBUTES, null_markers=("?",))

FUEL_ECONOMY_SPEC = ModelSpec(
    "highway_mpg", ("bore", "stroke", "compression_ratio", "horsepower", "peak_rpm")
)
BY_STYLE = ("body_style",)
