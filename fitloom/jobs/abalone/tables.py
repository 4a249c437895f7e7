"""The abalone table schema, source file format and ring count model spec."""

from fitloom.models.spec import ModelSpec
from fitloom.sources.delimited import LineFormat
from fitloom.sources.tables import InputTable

MEASURES = (
    "length",
    "diameter",
    "height",
    "whole_weight",
    "shucked_weight",
    "viscera_weight",
    "shell_weight",
)
RINGS_SPEC = ModelSpec("rings", ("sex", *MEASURES), categories=("sex",))

SAMPLES = InputTable(
    "abalone_samples",
    {
        "sample_id": "bigint",
        "region_no": "int",
        "site_id": "bigint",
        "sex": "string",
        **dict.fromkeys(RINGS_SPEC.measures, "double"),
    },
)
SAMPLE_FEED = "abalone"
# The files have no header or schema, so every field is initially read as a string.
SAMPLE_LINE_FORMAT = LineFormat(
    dict.fromkeys(RINGS_SPEC.columns, "string"), null_markers=("NA",)
)

BY_REGION = ("region_no",)
BY_SITE = ("site_id",)
