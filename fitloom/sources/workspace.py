"""Versioned storage for a job's output tables."""

import logging
import re
import secrets
import zlib
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fitloom.plans.execution import run_concurrently
from fitloom.plans.lineage import new_scratch_path
from fitloom.sources import files
from fitloom.sources.tables import create_local_dataframe

_TABLE_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_VERSION_GLOB = "v" + "[0-9]" * 8
_SUCCESS_MARKER = "_SUCCESS"
_DROPPED = "_DROPPED"
_CURRENT_VERSION_FILE = "_CURRENT"

_log = logging.getLogger(__name__)


class Workspace:
    """Versioned Parquet tables under one location on any Hadoop-compatible file system.

    Each save writes a new directory `<table>/v<number>`, and readers use the latest version with a success marker.
    An interrupted write therefore leaves the previous version readable, partial output is never treated as
    committed, and a table can be overwritten by a query that reads from it. Nothing is ever deleted; `superseded`
    lists what a retention job may remove. Concurrent writes to the same table are not supported.

    From the second version on, a pointer file records the latest version, so readers and writers do not need to
    list all versions. The pointer is updated before the write and is only trusted if that write has completed.

    If `schema` is given, tables are also registered under it in the Spark catalog for SQL access.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str | None = None):
        self.spark = spark
        self.schema = schema
        self.location = files.qualify_path(spark, str(location))
        if schema:
            spark.sql(
                "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
                [schema, self.location],
            )

    @classmethod
    def for_job(
        cls,
        spark: SparkSession,
        job_name: str,
        location: str | None,
        in_catalog: bool = False,
    ) -> "Workspace":
        """Return the workspace at `location`, or a new one under the checkpoint directory.

        The catalog schema, if any, is named after the job and location to avoid collisions with other workspaces.
        """
        location = str(location or new_scratch_path(spark, job_name))
        return cls(
            spark,
            location,
            f"{job_name}_{zlib.crc32(location.encode()):08x}" if in_catalog else None,
        )

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Atomically create or replace a table and read it back."""
        version_dir = self._claim_folder(table)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(version_dir)
        _log.info("saved %s in %s", table, version_dir)
        if self.schema:
            self._unregister(table)
            self.spark.catalog.createTable(
                f"{self.schema}.{table}", version_dir, "parquet", df.schema
            )
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def save_once(self, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a table if it exists, otherwise build and save it. This lets an interrupted job resume."""
        return self.read(table) if self.exists(table) else self.save(table, build())

    def save_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Save several tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.save, table, df) for table, df in tables.items())
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to an existing table, matching columns by name, and read back the full table."""
        schema = self.read(table).schema
        version_dir = self.folder(table)
        # Use a random attempt ID: with a shared one, this job would also commit task output left by a killed job.
        write_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        df.to(schema).write.mode("append").options(**write_options).parquet(version_dir)
        if self.schema and self.spark.catalog.tableExists(f"{self.schema}.{table}"):
            self.spark.catalog.refreshTable(f"{self.schema}.{table}")
        return self.spark.read.schema(schema).parquet(version_dir)

    def read(self, table: str) -> DataFrame:
        """Read the current version of a table."""
        version_dir = self.folder(table)
        if version_dir is None:
            raise LookupError(f"there is no table {table} in {self.location}")
        return self.spark.read.parquet(version_dir)

    def drop(self, table: str) -> None:
        """Drop a table, if it exists, by writing a tombstone marker."""
        if self.exists(table):
            files.touch(self.spark, f"{self._claim_folder(table)}/{_DROPPED}")
        if self.schema:
            self._unregister(table)

    def exists(self, table: str) -> bool:
        """Return whether a table has a committed version and has not been dropped since."""
        return self.folder(table) is not None

    def tables(self) -> list[str]:
        """Return the sorted names of all tables."""
        names = (path.rpartition("/")[2] for path in self._find("*"))
        return [
            name
            for name in names
            if _TABLE_NAME_PATTERN.fullmatch(name) and self.exists(name)
        ]

    def describe(self) -> DataFrame:
        """Return one row per table and column, with the table's column and row counts."""
        rows = []
        for table in self.tables():
            df = self.read(table)
            shape = (len(df.columns), df.count())
            rows += [
                (table, column_no, column, *shape)
                for column_no, column in enumerate(df.columns, start=1)
            ]
        return create_local_dataframe(
            self.spark,
            rows,
            "table_name string, column_no int, column_name string, n_columns int, n_rows bigint",
        )

    def folder(self, table: str) -> str | None:
        """Return the directory of a table's current version, or None if the table does not exist."""
        markers = self._find_latest(table, f"/{{{_SUCCESS_MARKER},{_DROPPED}}}")
        if not markers or markers[-1].endswith(_DROPPED):
            return None
        return markers[-1].removesuffix(f"/{_SUCCESS_MARKER}")

    def superseded(self, table: str) -> list[str]:
        """Return the directories of a table's superseded versions and incomplete writes."""
        current_dir = self.folder(table)
        return [
            version_dir
            for version_dir in self._find(f"{table}/{_VERSION_GLOB}")
            if version_dir != current_dir
        ]

    def _claim_folder(self, table: str) -> str:
        if not _TABLE_NAME_PATTERN.fullmatch(table):
            raise ValueError(
                f"{table!r} is not a table name: use lower-case letters, digits and underscores"
            )
        existing_dirs = self._find_latest(table)
        next_version = f"v{int(existing_dirs[-1][-8:]) + 1 if existing_dirs else 1:08d}"
        if existing_dirs:
            files.write_text_file(
                self.spark,
                f"{self.location}/{table}/{_CURRENT_VERSION_FILE}",
                next_version,
            )
        return f"{self.location}/{table}/{next_version}"

    def _find_latest(self, table: str, glob_suffix: str = "") -> list[str]:
        """Match `glob_suffix` in the version named by the pointer file, falling back to all versions."""
        latest_version = files.read_text_file(
            self.spark, f"{self.location}/{table}/{_CURRENT_VERSION_FILE}"
        )
        matches = (
            self._find(f"{table}/{latest_version}{glob_suffix}")
            if re.fullmatch(_VERSION_GLOB, latest_version)
            else []
        )
        return matches or self._find(f"{table}/{_VERSION_GLOB}{glob_suffix}")

    def _find(self, pattern: str) -> list[str]:
        return files.find(self.spark, self.location, pattern)

    def _unregister(self, table: str) -> None:
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(?)", [f"{self.schema}.{table}"])
