"""Compare a DataFrame with the result of a DuckDB query over the same source tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that columns, types and rows match, comparing doubles exactly; return the row count."""
    with connect(data_dir) as connection:
        connection.register("delivered", df.toArrow())
        columns = [
            f'"{name}"' + f'::TIMESTAMP AS "{name}"' * (dtype == "timestamp")
            for name, dtype in df.dtypes
        ]
        connection.execute(
            f"CREATE TABLE actual AS SELECT {', '.join(columns)} FROM delivered"
        )
        connection.execute(f"CREATE TABLE expected AS {query}")
        actual = connection.table("actual")
        expected = connection.table("expected")
        assert list(zip(actual.columns, actual.types)) == list(
            zip(expected.columns, expected.types)
        )
        unexpected = connection.sql(
            "FROM actual EXCEPT ALL FROM expected ORDER BY ALL LIMIT 5"
        ).fetchall()
        missing = connection.sql(
            "FROM expected EXCEPT ALL FROM actual ORDER BY ALL LIMIT 5"
        ).fetchall()
        assert (
            not unexpected and not missing
        ), f"surplus rows: {unexpected}\nmissing rows: {missing}"
        return len(actual)
