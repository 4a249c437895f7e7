"""Fitting, registering and validating the infection cost model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fitloom.jobs import job
from fitloom.jobs.patients.preparation import (
    assign_patient_splits,
    save_train_test_tables,
)
from fitloom.jobs.patients.tables import COST_SPEC, COST_MODELS, read_patients_with_cost
from fitloom.models.least_squares import fit_least_squares, regression_summary
from fitloom.models.linear_scoring import predict
from fitloom.models.metrics import regression_metrics
from fitloom.models.registry import (
    TERM_COLUMNS,
    build_coefficient_table,
    create_registry,
    register_model,
    compute_run_key,
    terms_to_models,
)
from fitloom.models.resampling import cross_validate
from fitloom.plans.lineage import materialise_small_result
from fitloom.sources.workspace import Workspace

MODEL_REGISTRY_TABLE = "cost_models"
N_FOLDS = 5


@job
def train_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the patients, fit and register the model, and evaluate the registered model on the test set.

    Saves `train`, `test`, a new `cost_models` registry and the model's `coefficients`.
    """
    workspace = Workspace.for_job(spark, "patient_cost", output_dir)
    train, test = save_train_test_tables(
        workspace, assign_patient_splits(spark, data_dir)
    )
    model = materialise_small_result(fit_least_squares(train, COST_SPEC))
    create_registry(workspace, MODEL_REGISTRY_TABLE)
    model_id = register_model(
        workspace, MODEL_REGISTRY_TABLE, model, run_key="training split"
    )

    terms = (
        workspace.read(MODEL_REGISTRY_TABLE)
        .filter(f"model_id = {model_id}")
        .select(*TERM_COLUMNS)
    )
    workspace.save("coefficients", build_coefficient_table(terms))
    test_metrics = regression_metrics(
        predict(test, terms_to_models(terms), COST_SPEC), COST_SPEC.label
    )
    return test_metrics.select(
        lit(model_id).cast("bigint").alias("model_id"),
        model.agg(expr("coalesce(sum(n), 0)")).scalar().alias("n_train"),
        expr("n_scored + n_unscored AS n_test"),
        "n_scored",
        "r_square",
        terms.agg(expr("bigint(octet_length(to_json(collect_list(struct(*)))))"))
        .scalar()
        .alias("model_bytes"),
    )


@job
def coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit on the training set, save the model as `cost_model`, and return its coefficients with significance tests."""
    model = fit_least_squares(
        assign_patient_splits(spark, data_dir).filter("split_name = 'train'"), COST_SPEC
    )
    return regression_summary(
        Workspace.for_job(spark, "patient_cost", output_dir).save("cost_model", model)
    )


@job
def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return the error on each held-out fold."""
    return cross_validate(
        read_patients_with_cost(spark, data_dir), COST_SPEC, "patientid", N_FOLDS
    )


@job
def by_hospital(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one model per hospital, save the models as `hospital_models`, and compare training and test metrics.

    A training R-squared far above the test R-squared indicates overfitting: the hospital has too few patients for
    its own model.
    """
    patients = assign_patient_splits(spark, data_dir).filter("hospital_no IS NOT NULL")
    group_keys = ["hospital_no"]
    fitted_models = fit_least_squares(
        patients.filter("split_name = 'train'"),
        COST_SPEC,
        group_keys,
        need_spare_rows=True,
    )
    models = Workspace.for_job(spark, "patient_cost", output_dir).save(
        "hospital_models", fitted_models
    )
    scored = predict(
        patients.filter("split_name = 'test'"), models, COST_SPEC, group_keys
    )
    test_metrics = regression_metrics(scored, COST_SPEC.label, group_keys).selectExpr(
        "hospital_no", "n_scored", "rmse AS test_rmse", "r_square AS test_r_square"
    )
    train_metrics = models.selectExpr(
        "hospital_no", "status", "n AS n_train", "r_square AS train_r_square"
    )
    return train_metrics.join(test_metrics, group_keys, "left").fillna({"n_scored": 0})


@job
def register_new_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_key: str | None = None,
) -> DataFrame:
    """Fit on all patients with a cost, append the model to the `cost_models` registry and return the registry.

    The first run in a workspace initialises the registry from the stored models. Retries are idempotent for the
    same `run_key`, which defaults to a digest of the training rows.
    """
    workspace = Workspace.for_job(spark, "patient_registry", output_dir)
    if not workspace.exists(MODEL_REGISTRY_TABLE):
        create_registry(
            workspace, MODEL_REGISTRY_TABLE, COST_MODELS.read(spark, data_dir)
        )
    patients = COST_SPEC.complete_cases(
        read_patients_with_cost(spark, data_dir)
    ).select(*COST_SPEC.columns)
    register_model(
        workspace,
        MODEL_REGISTRY_TABLE,
        fit_least_squares(patients, COST_SPEC),
        run_key or compute_run_key(patients),
    )
    return workspace.read(MODEL_REGISTRY_TABLE).select(*TERM_COLUMNS)
