"""Helpers for comparing DataFrames with each other and with SQL, and for building test data."""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlake.sources.dataset import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


def make_timestamp(text: str, **offset: float) -> datetime:
    """Parse a naive ISO timestamp and offset it by the given ``timedelta`` arguments."""
    return datetime.fromisoformat(text) + timedelta(**offset)


def make_reading(
    sensor, time, level="ERROR", temperature=20.0, vibration=100.0, suffix=""
):
    """Build a readings table row; ``suffix`` keeps IDs unique within the same second."""
    return (
        f"{time.isoformat()}_{sensor}{suffix}",
        level,
        sensor,
        temperature,
        vibration,
        time,
    )


def make_log_line(sensor, time, level="ERROR", temperature="20", vibration="100"):
    """Build a log line in the standard format."""
    metrics = f"(temperature\t{temperature}, vibration\t{vibration})"
    return f"[{time}]\t{level}\tsensor[{sensor}]:\t{metrics}"


def make_equipment_json(*records: tuple) -> str:
    """Serialize ``(equipment_id, name, group_name)`` records as JSON."""
    fields = ("equipment_id", "name", "group_name")
    return json.dumps(
        [dict(zip(fields, record, strict=True)) for record in records], indent=1
    )


def make_sensor_map_csv(*records: tuple) -> str:
    """Serialize ``(equipment_id, sensor_id)`` records as CSV."""
    return "\n".join(
        [
            "equipment_id,sensor_id",
            *(f"{equipment},{sensor}" for equipment, sensor in records),
        ]
    )


def write_delivery(directory: Path, equipment=(), sensors=(), lines=()) -> None:
    """Write the equipment list, sensor map and log file for one delivery."""
    directory.mkdir(parents=True)
    (directory / "equipment.json").write_text(make_equipment_json(*equipment))
    (directory / "equipment_sensors.csv").write_text(make_sensor_map_csv(*sensors))
    (directory / "equipment_failure_sensors.txt").write_text(
        "\n".join(lines), encoding="utf-8"
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame via Arrow, avoiding the Python workers that a list input requires."""
    return spark.createDataFrame(_make_arrow_table(rows, ddl), ddl)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator of rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_row() -> bool:
        rows_read.add(1)
        return True

    return df.filter(F.udf(count_row, "boolean").asNondeterministic()()), rows_read


def add_rows(data_dir: Path | str, table_name: str, rows: Sequence[tuple]) -> None:
    """Append rows to a table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    table = _make_arrow_table(rows, SCHEMAS[table_name])
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )


def make_data_dir(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``data_dir``; omitted tables are written empty."""
    for name in SCHEMAS:
        add_rows(data_dir, name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def run_concurrently(
    func: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run ``func`` for each name and return the completed futures, keyed by name.

    Uses a thread pool because a single small job leaves most cores idle.
    """
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(func, name) for name in names}


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted deterministically by value."""
    return _sort_rows(df.collect())


def get_parquet_mtimes(directory: str) -> dict[str, int]:
    """Return the modification time of every Parquet file under a directory, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
    }


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over ``data_dir`` and return its ``(name, type)`` columns and rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    columns = [
        column[:2] for column in connection.execute(f"DESCRIBE {sql}").fetchall()
    ]
    return columns, connection.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the SQL result, and return the row count."""
    columns, expected = run_sql(sql, data_dir)
    assert [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == columns
    assert_same_rows(df.collect(), expected)
    return len(expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a float tolerance and NaN equal to NaN."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _make_arrow_table(rows: Sequence[tuple], ddl: str) -> pa.Table:
    columns = (column.split() for column in ddl.split(","))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-10)
    return got == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return [str(value) for value in non_floats], [
            f"{v:.6e}" for v in row if isinstance(v, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)
