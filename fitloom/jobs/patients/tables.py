"""Input table definitions for patients and stored cost models, and the cost model specification."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.values import is_finite
from fitloom.models.registry import TERM_COLUMNS
from fitloom.models.spec import ModelSpec
from fitloom.sources.tables import InputTable

CATEGORICAL_COLUMNS = ("gender", "race", "marital_status")
CONDITION_COLUMNS = tuple(f"med_cond{number}" for number in range(1, 8))
COST_SPEC = ModelSpec(
    "infection_cost",
    ("age", *CATEGORICAL_COLUMNS, "bmi", *CONDITION_COLUMNS),
    CATEGORICAL_COLUMNS,
)

PATIENTS = InputTable(
    "patient_history",
    {
        "patientid": "bigint",
        "age": "int",
        **dict.fromkeys(CATEGORICAL_COLUMNS, "string"),
        "bmi": "double",
        "hospital_no": "int",
        "admitted_at": "timestamp_ntz",
        "stay_days": "int",
        **dict.fromkeys(("ward", "insurance"), "string"),
        "smoker": "boolean",
        **dict.fromkeys(
            ("prior_visits", *CONDITION_COLUMNS, "systolic_bp", "glucose"), "int"
        ),
        "procedure_codes": "array<string>",
        **dict.fromkeys(("discharged_to", "notes"), "string"),
        "infection_cost": "double",
    },
)
COST_MODELS = InputTable("cost_model_terms", TERM_COLUMNS)


def read_patients_with_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the patients with a finite, positive infection cost."""
    return PATIENTS.read(spark, data_dir).filter(
        f"infection_cost > 0 AND {is_finite('infection_cost')}"
    )
