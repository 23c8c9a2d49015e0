"""Test helpers for writing small input tables and comparing results regardless of row order."""

import math
import uuid
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scrimlake.crosscheck import build_statement
from scrimlake.sources.inputs import SCHEMAS
from scrimlake.sources.store import Store

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
# Defaults for columns that the crawler never leaves null.
_DEFAULT_VALUES = {
    "raw_matches": {"tournament": "Cup"},
    "raw_game_teams": {
        "game_url": "g1",
        "game_result": "LOSS",
        "first_blood": False,
        "first_tower": False,
        "dragon_types": [],
        "bans": [],
        "picks": [],
    },
    "raw_game_players": {
        "game_url": "g1",
        "game_number": 0,
        "team_side": "blue",
        "kills": 0,
        "deaths": 0,
        "assists": 0,
        "cs": 0,
    },
    "site_pages": {"url": "https://stats.example/", "http_status": 200},
}


def cluster_like_session(spark: SparkSession) -> SparkSession:
    """Create a session that plans small tables like large ones, without auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    return session


def small_files_session(spark: SparkSession, rows_per_file: int) -> SparkSession:
    """Create a session that limits rows per file, so even small tables are written as many files."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", rows_per_file)
    return session


def list_table_files(spark: SparkSession, warehouse: str, table: str) -> set[str]:
    """Return the current data files of a stored table."""
    return set(Store(spark, warehouse).read(table).inputFiles())


def at(**offset: float) -> datetime:
    """Return the UTC timestamp at the given offset from Monday, 1 January 2024."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(**offset)


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append a Parquet file to each given input table, and create any other missing tables as empty.

    By default, ids continue from the table's existing row count and timestamps increase with those ids.
    Each row can override either value.
    """
    for table, ddl in SCHEMAS.items():
        schema = pa.schema(
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, ddl.split(", "))
        )
        path = Path(folder) / f"{table}.parquet"
        if path.exists() and table not in tables:
            continue
        first_id = len(read_input_rows(folder, table)) + 1 if path.exists() else 1
        rows = [
            {
                schema.names[0]: row_id,
                schema.names[1]: at(minutes=row_id),
                **_DEFAULT_VALUES.get(table, {}),
                **row,
            }
            for row_id, row in enumerate(tables.get(table, ()), first_id)
        ]
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), path / f"{uuid.uuid4().hex}.parquet"
        )
    return str(folder)


def make_game_page(url: str, kills: Mapping[str, int]) -> dict:
    """Build a game page record containing only the given blue-side players, all on the same champion."""
    champion_link = "<a href='champion-stats' title='Axe stats'></a>"
    blue_rows = "".join(
        f"<tr><td>{champion_link}<a href='player-stats'>{name}</a><td><td>{kills[name]}/0/0<td>0"
        for name in kills
    )
    html = "".join(
        f"<table class='playersInfosLine'>{rows}</table>" for rows in (blue_rows, "")
    )
    return {"kind": "game", "url": url, "html": html}


def read_input_rows(folder: Path | str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def collect_rows(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        (tuple(row.values()) for row in collect_rows(frame.select(*columns or "*"))),
        key=_sort_key,
    )


def run_reference_sql(folder: str, name: str) -> list[dict]:
    """Run the named reference query on an input folder with DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(build_statement(name))).to_pylist()


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that both inputs have the same rows in any order, with a small tolerance for floats."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    float_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, float)
    }

    def row_sort_key(row: dict) -> tuple:
        return _sort_key(
            [
                row[name]
                for name in sorted(row, key=lambda name: (name in float_columns, name))
            ]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        within_tolerance = {
            name: actual_row[name]
            for name in float_columns
            if _are_close(actual_row.get(name), expected_row.get(name))
        }
        assert actual_row == expected_row | within_tolerance
    assert len(actual) == len(expected)


def _are_close(left: float | None, right: float | None) -> bool:
    return (
        left is not None
        and right is not None
        and math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    )


def _sort_key(value) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    return (0, 0) if value is None else (1, value)
