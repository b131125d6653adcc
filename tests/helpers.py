"""Test helpers for building small source tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ratewright import plain_sql
from ratewright.sources.schemas import SOURCE_TABLES, TREE_SCHEMA

_NODE_FIELDS = {
    "feature": pa.string(),
    "threshold": pa.float64(),
    "left_child": pa.int32(),
    "right_child": pa.int32(),
    "leaf_value": pa.float64(),
    "cover": pa.int64(),
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    TREE_SCHEMA["nodes"]: pa.list_(pa.struct(_NODE_FIELDS)),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def simulate_crash(target, name: str, after_the_call: bool = False):
    """Return a patch that raises ``SimulatedCrash`` just before or just after the named function runs."""
    original = getattr(target, name)

    def crash(*args, **kwargs):
        if after_the_call:
            original(*args, **kwargs)
        raise SimulatedCrash

    return mock.patch.object(target, name, crash)


@contextmanager
def settings(spark, values: dict):
    """Temporarily override session settings, resetting them to their defaults on exit."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def count_shuffled_rows(spark, action) -> int:
    """Call ``action`` and return the number of shuffle records its tasks write."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def write_tables(folder, **tables) -> str:
    """Append the given rows to each named source table as one new Parquet file."""
    for name, rows in tables.items():
        path = Path(folder) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows),
            path / f"part-{len(list(path.iterdir())):03d}.parquet",
        )
    return str(folder)


def make_line_rows(file_name: str, *lines: str) -> list[dict]:
    """Build one row per line of a raw input file."""
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def collect_rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by(rows: list[dict], *key_cols: str) -> dict:
    """Index rows by the key columns, asserting that the key is unique."""
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[name] for name in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def run_reference_sql(source_dir: str, name: str) -> list[dict]:
    """Run the named reference query in DuckDB against the tables in ``source_dir`` and return its rows."""
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        for table in SOURCE_TABLES:
            path = Path(source_dir) / f"{table}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
            else:
                conn.register(table, _to_arrow_table(table, []))
        return conn.sql(plain_sql.build_statement(name)).to_arrow_table().to_pylist()


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring row order but not column order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"\n{actual_row} is not\n{expected_row}"


def assert_within_rank(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    """Assert that the estimate is one of the values and that its rank is close to the target quantile."""
    lower_rank = sum(value < estimate * (1 - 1e-12) for value in values) / len(values)
    upper_rank = sum(value <= estimate * (1 + 1e-12) for value in values) / len(values)
    margin = rank_error + 1 / len(values)
    assert (
        lower_rank < upper_rank
        and lower_rank - margin <= quantile <= upper_rank + margin
    )


def _to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {col: _ARROW_TYPES[dtype] for col, dtype in SOURCE_TABLES[name].items()}
        ),
    )


def _row_sort_key(row: dict) -> tuple:
    values = [
        value.timestamp() if hasattr(value, "timestamp") else value
        for value in row.values()
    ]
    return (
        [repr(value) for value in values if not isinstance(value, float | list)],
        [
            float(f"{value:.9g}")
            for value in values
            if isinstance(value, float) and not math.isnan(value)
        ],
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected
