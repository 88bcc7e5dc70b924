"""Compare a DataFrame with expected rows, in any order and up to floating-point noise."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from halfstar.sources.schemas import TABLES

DUCKDB_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def open_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with a view of each input table that the folder has."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-8,
) -> None:
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    ours, theirs = (sorted(map(tuple, side), key=_order) for side in (rows, expected))
    assert len(ours) == len(theirs), f"{len(ours)} rows instead of {len(theirs)}"
    for left, right in zip(ours, theirs, strict=True):
        same = all(_same(a, b, tolerance) for a, b in zip(left, right, strict=True))
        assert same, f"{left} instead of {right}"


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-8
) -> None:
    with open_tables(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            DUCKDB_TYPES.get(str(kind), str(kind).lower()) for kind in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types, strict=True))
        assert_same_rows(actual, expected.fetchall(), tolerance)


def plan_of(rows: DataFrame) -> str:
    execution = rows._jdf.queryExecution()
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def shuffled_scans(rows: DataFrame) -> list[set[str]]:
    """The columns of each stored table whose rows enter a shuffle before they are looked up."""
    found = []

    def visit(node, is_shuffled: bool) -> None:
        name, children = node.nodeName(), node.children()
        if is_shuffled and name.startswith("Scan parquet"):
            found.append(set(node.schema().fieldNames()))
        for number in range(children.size()):
            is_looked_up = "Join" in name and number == 1
            visit(
                children.apply(number),
                name == "Exchange" or is_shuffled and not is_looked_up,
            )

    visit(rows._jdf.queryExecution().executedPlan().executedPlan(), False)
    return found


def _order(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    numbers = [value for value in row if isinstance(value, float)]
    return exact, [
        (True, 0.0) if math.isnan(x) else (False, round(x, 6)) for x in numbers
    ]


def _same(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
