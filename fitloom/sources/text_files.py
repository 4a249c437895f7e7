"""Load a directory of delimited text files into a table, quarantining malformed lines."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from fitloom.operators.placement import cluster_by_keys
from fitloom.sources.delimited import (
    LineFormat,
    get_loaded_records,
    parse_lines,
    get_rejected_lines,
)
from fitloom.sources.workspace import Workspace


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all lines under `input_dir`, including blank ones, as `file`, `block_start`, `line` and `line_no`.

    Spark reads a large file as several blocks in parallel. `line_no` is 1-based within the block at byte
    offset `block_start`, which identifies a line without a second pass or a shuffle.
    """
    lines_df = spark.read.text(input_dir, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block_start",
        "value AS line",
    )
    return lines_df.mapInArrow(
        _add_line_numbers,
        "file string, block_start bigint, line string, line_no bigint",
    )


def parse_files(
    spark: SparkSession, input_dir: str, line_format: LineFormat
) -> DataFrame:
    """Apply `parse_lines` to the files under `input_dir`. The header, if any, is the first line of each file."""
    return parse_lines(
        read_lines(spark, input_dir),
        line_format,
        is_first_line="(block_start = 0 AND line_no = 1)",
    )


def load_files(
    workspace: Workspace, table: str, input_dir: str, line_format: LineFormat, key: str
) -> DataFrame:
    """Overwrite `table` with the valid records, clustered by `key`, and `<table>_rejected` with the rejected lines."""
    parsed_df = parse_files(workspace.spark, input_dir, line_format)
    loaded_df = cluster_by_keys(get_loaded_records(parsed_df, line_format), key)
    rejected_df = get_rejected_lines(parsed_df, line_format)
    return workspace.save_all({table: loaded_df, f"{table}_rejected": rejected_df})[0]


def _add_line_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current_block, lines_seen = None, 0
    for batch in batches:
        files = batch["file"]
        block_starts = batch["block_start"]
        is_new_block = pc.or_(
            pc.not_equal(files[1:], files[:-1]),
            pc.not_equal(block_starts[1:], block_starts[:-1]),
        )
        boundaries = [
            0,
            *(np.flatnonzero(is_new_block.to_numpy(zero_copy_only=False)) + 1),
            len(batch),
        ]
        line_no = np.empty(len(batch), np.int64)
        for start, end in zip(boundaries, boundaries[1:]):
            if (files[start], block_starts[start]) != current_block:
                current_block = (files[start], block_starts[start])
                lines_seen = 0
            line_no[start:end] = lines_seen + np.arange(1, end - start + 1)
            lines_seen += end - start
        yield batch.append_column("line_no", pa.array(line_no))
