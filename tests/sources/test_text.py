"""Tests for parsing delimited lines and loading directories of text files."""

import random
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from fitloom.jobs.abalone import preparation as abalone
from fitloom.jobs.abalone.duckdb_sql import INFERRED_COLUMNS
from fitloom.jobs.auctions import preparation as auctions
from fitloom.jobs.auctions.duckdb_sql import LOADED_PURCHASES
from fitloom.jobs.duckdb_sql import parse_feed_sql
from fitloom.sources.delimited import (
    LineFormat,
    infer_types,
    get_loaded_records,
    parse_lines,
)
from fitloom.sources.text_files import load_files
from fitloom.sources.workspace import Workspace
from tests.support.tables import assert_same_rows

FORMAT = LineFormat({"id": "int", "note": "string"}, header=True, quoting=True)


def write_feed(dataset, feed: str, output_dir: Path) -> str:
    output_dir.mkdir()
    for file in dataset.rows(
        f"SELECT file_id, list(line ORDER BY line_no) AS lines FROM delivery_lines WHERE feed = '{feed}' GROUP BY 1"
    ):
        (output_dir / f"{file['file_id']}.csv").write_text(
            "".join(f"{line}\n" for line in file["lines"]), encoding="utf-8"
        )
    return str(output_dir)


def test_parse_lines_assigns_one_outcome_per_line(table):
    # Synthetic test data: includes deliberately malformed lines.
    outcomes = {
        "1,looks like data": ("header", None, None, None),
        '2,"a, ""b"""': ("loaded", None, 2, 'a, "b"'),
        '" 3 ", NULL ': ("loaded", None, 3, " NULL "),
        ',""': ("loaded", None, None, None),
        '4,"' + '😀""' * 50_000 + '"': ("loaded", None, 4, '😀"' * 50_000),
        "": ("rejected", "1 fields instead of 2", None, None),
        "5,a,": ("rejected", "3 fields instead of 2", None, None),
        '6,17" rims': ("rejected", "misplaced quote", None, None),
        '7,"open': ("rejected", "misplaced quote", None, None),
        '8,"a" ': ("rejected", "misplaced quote", None, None),
        '9,"a\nb"': ("rejected", "line break", None, None),
        "1.5,a": ("rejected", "id is not a valid int", None, None),
    }
    parsed = parse_lines(
        table("line_no bigint, line string", enumerate(outcomes, start=1)), FORMAT
    )
    assert {
        row.line: (row.outcome, row.reason, row.id, row.note)
        for row in parsed.collect()
    } == outcomes


@pytest.mark.parametrize("quoting", [False, True])
def test_parse_lines_matches_duckdb_on_fuzzed_input(spark, quoting):
    # Synthetic test data: random combinations of valid and invalid fields.
    tokens = [
        *'7 -7 +7 0.5 2024-02-29 2023-02-29 2023-01-05 ? x é " "" "a,b" , . - 2147483648'.split(),
        "",
        " ",
        "\n",
    ]
    columns = {
        "a": "int",
        "b": "string",
        "c": "double",
        "d": "timestamp_ntz",
        "e": "bigint",
    }
    rng = random.Random(4)
    line_format = LineFormat(columns, header=True, quoting=quoting, null_markers=("?",))

    def fuzz_field(field):
        field = rng.choice(
            [field] * 9
            + [
                rng.choice(tokens),
                field + rng.choice(tokens),
                rng.choice(tokens) + field,
            ]
        )
        return f'"{field}"' if rng.random() < 0.1 else field

    lines = [
        ",".join(map(fuzz_field, ["1", "note", "2.5", "2022-12-28", "3"]))
        for _ in range(5_000)
    ]
    lines_pdf = pd.DataFrame(
        {
            "file_id": 1,
            "line_no": range(1, len(lines) + 1),
            "feed": "any",
            "line": lines,
        }
    )
    duckdb_result = duckdb.from_df(lines_pdf).query(
        "delivery_lines",
        f"FROM ({parse_feed_sql('any', line_format)}) WHERE outcome = 'loaded'",
    )
    expected = duckdb_result.select("line_no", *columns).to_arrow_table().to_pylist()
    assert 1_000 < len(expected) < 4_000
    assert_same_rows(
        get_loaded_records(
            parse_lines(spark.createDataFrame(lines_pdf), line_format),
            line_format,
            "line_no",
        ),
        expected,
    )


def test_quotes_are_literal_when_quoting_is_disabled(table):
    unquoted_format = LineFormat({"id": "int", "note": "string"}, null_markers=("?",))
    parsed = parse_lines(
        table("line string", [('?,17" rims',), ("1,?",), ("2, ?",)]), unquoted_format
    )
    assert {(row.id, row.note) for row in parsed.collect()} == {
        (None, '17" rims'),
        (1, None),
        (2, " ?"),
    }


def test_single_value_widens_inferred_type(table):
    df = table(
        "a string, b string, c string, d string",
        [("1", "1", "1", None)] * 50 + [(" -2 ", "2147483648", "1e3", None)],
    )
    assert infer_types(df) == {"a": "int", "b": "double", "c": "string", "d": "string"}


def test_only_first_line_is_header_regardless_of_file_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 300)
    configure("spark.sql.files.openCostInBytes", 0)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    (input_dir / "long.csv").write_text(
        "".join(f"{row_id},x\r\n" for row_id in range(200))
    )
    (input_dir / "blank header.csv").write_text("\n200,x\n\n")
    (input_dir / "short.csv").write_text("id,note\n201,x")
    workspace = Workspace(spark, tmp_path / "tables")
    loaded = load_files(workspace, "notes", str(input_dir), FORMAT, key="id")
    assert sorted(row.id for row in loaded.collect()) == list(range(1, 202))
    assert [
        (row.line_no, row.line) for row in workspace.read("notes_rejected").collect()
    ] == [(3, "")]


def test_loads_auction_purchase_files(spark, small_data, tmp_path):
    input_dir = write_feed(small_data, "auctions", tmp_path / "files")
    assert_same_rows(
        auctions.load_files(spark, input_dir), small_data.rows(LOADED_PURCHASES)
    )


def test_loads_abalone_files(spark, small_data, tmp_path):
    input_dir = write_feed(small_data, "abalone", tmp_path / "files")
    assert_same_rows(
        abalone.load_untyped_files(spark, input_dir), small_data.rows(INFERRED_COLUMNS)
    )


def test_load_untyped_files_infers_schema_and_profiles_columns(spark, tmp_path):
    (tmp_path / "samples.txt").write_text(
        "F,0.5,1,x,NA,1,1,1,7\nNA,1.5,2,3,,1,1,1,9\ntoo,short\n"
    )
    report = sorted(
        map(tuple, abalone.load_untyped_files(spark, str(tmp_path)).collect())
    )
    assert len(report) == 9
    assert report[:5] == [
        (1, "sex", "string", 1, 1, None, None, None),
        (2, "length", "double", 2, 0, 0.5, 1.5, 1.0),
        (3, "diameter", "int", 2, 0, 1.0, 2.0, 1.5),
        (4, "height", "string", 2, 0, None, None, None),
        (5, "whole_weight", "string", 0, 2, None, None, None),
    ]
