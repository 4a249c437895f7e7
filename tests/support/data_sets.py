"""Parquet datasets for the job tests, and variants derived from them."""

from pathlib import Path

import duckdb
import pandas as pd

TABLE_KEYS = {
    "auction_purchases": "refid",
    "car_specs": "car_id",
    "forest_patches": "id",
    "forest_unlabeled": "id",
    "abalone_samples": "sample_id",
    "patient_history": "patientid",
    "census_persons": "row_id",
    "census_homes": "row_id",
    "delivery_lines": "line_no",
}
MODEL_TABLES = ("cost_model_terms", "state_tree_nodes", "forest_tree_nodes")
DATASET_VARIANTS = ("awkward", "tiny", "empty")

# Synthetic test data: in every n-th row, the column is overwritten with one of these values.
_MISSING_VALUES_SQL = "NULL, 'nan', 'inf', '-inf'"
_EDGE_CASE_VALUES = {
    "auction_purchases": {
        "vnst": (47, "NULL, '', 'é', '😀', 'ｚ', 'YT '"),
        "vehbcost": (23, f"{_MISSING_VALUES_SQL}, 2.5, 3.5, -0.5, 7000.5, 3e9"),
        "isbadbuy": (53, "NULL, 9, -1"),
        "vehodo": (59, "NULL, 2147483647, -2147483648"),
        "byrno": (3, "1"),
        "purchdate": (61, "NULL, '2021-03-31 23:59:59'"),
        "transmission": (67, "NULL, '', 'NULL'"),
        "mmrcurrentretailcleanprice": (
            29,
            "'+7', ' -0 ', '007', '2147483647', '2147483648', '12' || chr(10), chr(9) || '12', '١٢', '1e3', '5.', '-'",
        ),
    },
    "car_specs": {
        "body_style": (131, "NULL, '', 'two', 'three', 'three', 'Sedan '"),
        "bore": (37, _MISSING_VALUES_SQL),
        "highway_mpg": (41, "NULL"),
    },
    "forest_patches": {
        "cover_type": (61, "NULL, 0, 8"),
        "slope": (67, "NULL"),
        "soil_type3": (71, "NULL, 2, -1"),
        "soil_type40": (1, "0"),
    },
    "forest_unlabeled": {"elevation": (43, "NULL")},
    "abalone_samples": {
        "sex": (211, "NULL, '', 'A', 'é'"),
        "site_id": (3, "7"),
        "region_no": (97, "NULL, 99, -1"),
        "shell_weight": (41, _MISSING_VALUES_SQL),
        "rings": (43, _MISSING_VALUES_SQL),
    },
    "patient_history": {
        "gender": (151, "NULL, '', 'f '"),
        "race": (157, "'it''s \\ ${odd}', 'a=b', '😀', 'ｚ'"),
        "bmi": (37, _MISSING_VALUES_SQL),
        "infection_cost": (41, f"{_MISSING_VALUES_SQL}, 0, -5"),
    },
    "census_persons": {
        "h_state": (499, "NULL, -3, 100, 1000"),
        "earns": (43, f"{_MISSING_VALUES_SQL}, 0"),
        "hours": (47, f"{_MISSING_VALUES_SQL}, 0, 1e-320"),
        "professional": (53, "NULL, 2"),
    },
    "census_homes": {"row_id": (5, "NULL, 11, 11, 11"), "married": (31, "NULL")},
}

# Synthetic test data: deliberately corrupt raw feed lines and stored models.
_CORRUPTION_SQL = """
    UPDATE delivery_lines SET line = [
        line || chr(10) || line, line || chr(13), '', line || ',', '"' || line, replace(line, ',', ' , '),
        regexp_replace(line, '^[^,]*', '""'), regexp_replace(line, '^([^,]*)', '"\\1"'),
        regexp_replace(line, '^([^,]*)', '"\\1" '), regexp_replace(line, '[^,]*$', '2147483648'),
        regexp_replace(line, '[^,]*$', ' +12 '), regexp_replace(line, '-[0-9]{2}-[0-9]{2}', '-02-30'),
        regexp_replace(line, '[^,]*$', '')
    ][line_no // 7 % 13 + 1] WHERE line_no % 7 = 0;
    DELETE FROM delivery_lines WHERE line_no = 1 AND file_id % 2 = 0;
    INSERT INTO cost_model_terms VALUES
        (-1, 'age=5', 1, 0, 0), (-1, 'gender', 2, 'nan', 5), (-1, 'height', 3, 1, NULL),
        (0, 'intercept', 'inf', 1, 1), (0, 'bmi', 0, -1, 9),
        (3, 'race=a=b', 5, 2, 1), (3, 'race=', 7, 2, 1000000000000), (3, 'race=😀', -1, 'inf', 3);
    UPDATE state_tree_nodes SET feature = 'colour' WHERE node_no = 5 AND feature IS NOT NULL;
    UPDATE state_tree_nodes SET threshold = [NULL, 'nan', 'inf'][node_no - 5]::double WHERE node_no BETWEEN 6 AND 8;
    DELETE FROM state_tree_nodes WHERE node_no = 19 OR (vnst = 'ZK' AND node_no = 1);
    INSERT INTO state_tree_nodes
        SELECT 'ZW', 1::bigint << depth, if(depth < 62, 'vehodo', NULL), 100000 - 900 * depth, depth % 3
        FROM range(63) chain(depth) UNION ALL VALUES ('ZW', 0, NULL, NULL, 1), ('ZW', -2, NULL, NULL, 1);
    UPDATE forest_tree_nodes SET threshold = 'nan' WHERE node_no % 97 = 0;
    UPDATE forest_tree_nodes SET feature = 'colour' WHERE node_no % 89 = 0;
    DELETE FROM forest_tree_nodes WHERE node_no % 83 = 0 OR (tree_no = 3 AND node_no = 1) OR tree_no > 12;
    INSERT INTO forest_tree_nodes VALUES
        (0, 1, 2, NULL, NULL, 1), (7, -4, 1, NULL, NULL, -9), (7, 0, 1, NULL, NULL, 12);
"""


class DataSet:
    """A directory of Parquet tables, each exposed as a DuckDB view of the same name."""

    def __init__(self, name: str, data_dir: Path):
        self.name, self.dir = name, str(data_dir)
        self.database = duckdb.connect()
        for table in (*TABLE_KEYS, *MODEL_TABLES):
            self.database.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )

    @property
    def is_typical(self) -> bool:
        """Whether the dataset is large and representative enough for models to reach their expected accuracy."""
        return self.name in ("sf0.01", "sf0.1")

    def rows(self, sql: str) -> list[dict]:
        """Run a query and return its rows as dicts of Python values."""
        result = self.database.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]

    def frame(self, sql: str) -> pd.DataFrame:
        """Run a query and return a pandas DataFrame, with numeric nulls as NaN for use with NumPy."""
        return self.database.sql(sql).to_arrow_table().to_pandas()


def write_dataset_variant(name: str, source: DataSet, output_dir: Path) -> None:
    """Write a variant of `source`: 'awkward' (edge-case values and skewed keys), 'tiny' (a few rows) or 'empty'."""
    conn = duckdb.connect()
    for table in (*TABLE_KEYS, *MODEL_TABLES):
        conn.execute(f"CREATE TABLE {table} AS FROM '{source.dir}/{table}.parquet'")
        key = TABLE_KEYS.get(table)
        if name == "empty":
            conn.execute(f"DELETE FROM {table}")
        elif name == "tiny" and key:
            conn.execute(
                f"DELETE FROM {table} WHERE {key} > (SELECT min({key}) + 2 FROM {table})"
            )
        elif name == "awkward":
            for column, (stride, values) in _EDGE_CASE_VALUES.get(table, {}).items():
                choices = values.split(", ")
                for index, value in enumerate(choices):
                    predicate = f"{key} % {stride * len(choices)} = {stride * index}"
                    conn.execute(
                        f"UPDATE {table} SET {column} = {value} WHERE {predicate}"
                    )
    if name == "awkward":
        conn.execute(_CORRUPTION_SQL)
    for table in (*TABLE_KEYS, *MODEL_TABLES):
        conn.execute(f"COPY {table} TO '{output_dir}/{table}.parquet'")
