"""Input table definitions and schema validation."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fitloom.functions.arrow import arrow_schema
from fitloom.functions.sql_text import quoted

CHECK_INPUTS_SETTING = "spark.fitloom.checkInputs"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has a different type."""


@dataclass(frozen=True)
class InputTable:
    """A Parquet table `<name>.parquet` in a data directory, with its ordered column names and SQL types."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{quoted(name)} {data_type}" for name, data_type in self.columns.items()
        )

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema, running `check` first if input validation is enabled."""
        if spark.conf.get(CHECK_INPUTS_SETTING, "false") == "true":
            self.check(spark, data_dir)
        return spark.read.schema(self.ddl).parquet(self.path(data_dir))

    def check(self, spark: SparkSession, data_dir: str) -> None:
        """Raise `SchemaMismatchError` unless the stored table has every declared column with its declared type."""
        actual_types = dict(spark.read.parquet(self.path(data_dir)).dtypes)
        mismatches = [
            f"{name} should be {data_type} but is {actual_types.get(name, 'absent')}"
            for name, data_type in self.columns.items()
            if actual_types.get(name) != data_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")

    def stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream Parquet files from `input_dir` using the declared schema."""
        reader = spark.readStream.schema(self.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_dir)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows. Using Arrow avoids a Python stage in every query on it."""
    pa_schema = arrow_schema(schema)
    records = [dict(zip(pa_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa_schema), schema)
