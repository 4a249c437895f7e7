"""Load and profile abalone samples, and pack them into per-site arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fitloom.functions.sql_text import array_sql, literal, explode_rows_sql
from fitloom.functions.values import finite_or_null
from fitloom.jobs import job
from fitloom.jobs.abalone.tables import (
    BY_SITE,
    MEASURES,
    RINGS_SPEC,
    SAMPLE_LINE_FORMAT,
    SAMPLES,
)
from fitloom.operators.packing import (
    pack_columns,
    pack_matrix,
    unpack_columns,
    unpack_matrix,
)
from fitloom.operators.placement import repartition_evenly
from fitloom.operators.profiling import table_summary
from fitloom.plans.lineage import checkpoint
from fitloom.sources.delimited import (
    get_loaded_records,
    get_rejected_lines,
    with_inferred_types,
)
from fitloom.sources.text_files import parse_files
from fitloom.sources.workspace import Workspace

# Limits each packed row to about 14 MB of measurements.
SITE_BLOCK_ROWS = 250_000


@job
def load_untyped_files(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load a directory of headerless files into `samples`, inferring types from all lines, and profile the columns.

    Lines with the wrong number of fields are written to `samples_rejected`.
    """
    workspace = Workspace.for_job(spark, "abalone_load", output_dir)
    parsed_df = parse_files(spark, folder, SAMPLE_LINE_FORMAT)
    typed_df = with_inferred_types(
        checkpoint(get_loaded_records(parsed_df, SAMPLE_LINE_FORMAT))
    )
    samples, _ = workspace.save_all(
        {
            "samples": typed_df,
            "samples_rejected": get_rejected_lines(parsed_df, SAMPLE_LINE_FORMAT),
        }
    )

    def build_stats_exprs(column_no: int, name: str, data_type: str) -> dict[str, str]:
        numeric_expr = "double(NULL)" if data_type == "string" else f"double({name})"
        return {
            "column_no": literal(column_no),
            "column_name": literal(name),
            "inferred_type": literal(data_type),
            "n_values": f"count({name})",
            "n_null": f"count(*) - count({name})",
            "min_value": f"min({numeric_expr})",
            "max_value": f"max({numeric_expr})",
            "mean_value": f"avg({numeric_expr})",
        }

    return samples.agg(
        expr(
            explode_rows_sql(
                build_stats_exprs(i, *column)
                for i, column in enumerate(samples.dtypes, start=1)
            )
        )
    )


@job
def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the samples: counts, min, max and mode, plus quartiles for numeric columns."""
    return table_summary(SAMPLES.read(spark, data_dir))


@job
def packed_columns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Save each site's samples as one row of parallel arrays, ordered by `sample_id`, with missing values as null.

    Set `block_rows` if a site may be too large for one row. Larger sites are then split across multiple rows,
    which can be ordered by `rows_before`.
    """
    array_exprs = {
        "sample_ids": "sample_id",
        "sex": "sex",
        **{name: finite_or_null(name) for name in RINGS_SPEC.measures},
    }
    packed_df = pack_columns(
        read_site_samples(spark, data_dir),
        BY_SITE,
        "sample_id",
        array_exprs,
        block_rows,
    )
    site_arrays = packed_df.selectExpr(
        *BY_SITE,
        *(["rows_before"] if block_rows else []),
        "bigint(n_rows) AS n",
        *array_exprs,
    )
    return Workspace.for_job(spark, "abalone_pack", output_dir).save(
        "site_arrays", repartition_evenly(site_arrays)
    )


@job
def packed_matrices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_rows: int = SITE_BLOCK_ROWS,
) -> DataFrame:
    """Save each site's measurements as a row-major `matrix` ordered by `sample_id`, along with its `width`.

    Sites with more than `block_rows` samples are split across multiple rows, which can be ordered by `rows_before`.
    """
    vector_expr = array_sql(map(finite_or_null, MEASURES))
    packed_df = pack_matrix(
        read_site_samples(spark, data_dir),
        BY_SITE,
        "sample_id",
        vector_expr,
        block_rows,
    )
    matrices = packed_df.select(*BY_SITE, "rows_before", "width", "matrix")
    return Workspace.for_job(spark, "abalone_pack", output_dir).save(
        "site_matrices", matrices
    )


def unpack_measures(matrices: DataFrame) -> DataFrame:
    """Explode the output of `packed_matrices` into one row per sample, numbered within each site."""
    return unpack_matrix(matrices, BY_SITE, MEASURES)


def unpack_samples(site_arrays: DataFrame) -> DataFrame:
    """Explode the output of `packed_columns` into one row per sample, numbered within each site."""
    return unpack_columns(
        site_arrays.withColumnRenamed("sample_ids", "sample_id"),
        BY_SITE,
        ["sample_id", *RINGS_SPEC.columns],
    )


def read_site_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples that have a non-null `site_id`."""
    return SAMPLES.read(spark, data_dir).filter("site_id IS NOT NULL")
