"""Shared test helpers."""

import math
import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmill.sources.tables import SCHEMAS, table_path


def get_sample_data_dir(scale: str) -> str:
    """Return the directory containing the sample tables for the given scale."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all standard tables to ``data_dir`` as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in tables.get(table_name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(data_dir), table_name)
        )
    return str(data_dir)


def generate_skewed_likes(seed: int) -> list[tuple[int, int]]:
    """Generate many small baskets, a dozen large ones (two identical) and a hot movie liked by a third of users."""
    rng, movies = random.Random(seed), range(-5, 115)
    sizes = [
        110,
        100,
        70,
        40,
        30,
        25,
        20,
        20,
        15,
        12,
        10,
        *(rng.randint(1, 5) for _ in range(60)),
    ]
    baskets = [
        set(rng.sample(movies, size)) | ({50} if i % 3 == 0 else set())
        for i, size in enumerate(sizes)
    ]
    return [
        (user, movie)
        for user, basket in enumerate([*baskets, baskets[1], {999}])
        for movie in basket
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query in an in-memory DuckDB database with the standard tables registered as views."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{table_path(data_dir, table_name)}'"
            )
        return pa.table(conn.sql(sql).arrow())


def read_sorted_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all part files in a text output directory."""
    return sorted(
        line
        for part_file in output_dir.glob("part-*")
        for line in part_file.read_text().splitlines()
    )


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = df.toArrow() if isinstance(df, DataFrame) else df
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(
    df: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the expected rows in any order, comparing doubles within ``tolerance``."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of a DuckDB query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_sorted_rows(expected))


def _values_equal(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: Sequence) -> list:
    """Build a sort key with non-float values first, so that floating-point error can't reorder rows."""
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values + [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]
