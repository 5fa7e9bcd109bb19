"""Helpers for building small tables and comparing results."""

import csv
import math
import re
import uuid
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError

from landloom.distributed.joins import BROADCAST_SETTING
from landloom.distributed.medians import GROUP_ROWS_SETTING
from landloom.sources.tables import TABLES, table_path, table_schema

NAN = math.nan

# Force the large-data code paths: no broadcast joins, no in-memory groups, many partitions.
FORCE_SHUFFLE_SETTINGS = {
    BROADCAST_SETTING: 0,
    GROUP_ROWS_SETTING: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=minutes)


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Omitted columns are null."""
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype]) for column, dtype in TABLES[name].items()
    )
    return pa.Table.from_pylist(rows, schema)


def table(spark, name: str, rows: list[dict]):
    return spark.createDataFrame(arrow_table(name, rows), table_schema(name))


def save_table(
    folder: Path, name: str, rows: list[dict], file_name: str | None = None
) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / f"{file_name or name}.parquet"
    pq.write_table(arrow_table(name, rows), path)
    return str(path)


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def csv_rows(folder: Path) -> list[list[str]]:
    """Return the header and rows of a CSV directory, reading part files in name order."""
    header, rows = None, []
    for part_path in sorted(folder.rglob("part-*")):
        with part_path.open(newline="", encoding="utf-8") as file:
            part_header, *part_rows = csv.reader(file)
        assert header in (None, part_header)
        header, rows = part_header, rows + part_rows
    return [header, *rows]


def data_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map each data file under ``folder`` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("part-*")}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return len(re.findall(r"(?<!Broadcast)Exchange", physical_plan(df)))


def track_shuffled_rows(spark):
    """Return a context manager whose list is filled on exit with each stage's shuffled row count."""
    return stage_figures(spark, lambda stage: stage.shuffleWriteRecords())


@contextmanager
def stage_figures(spark, figure):
    """Yield a list filled on exit with the metric ``figure(stage)`` for each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages early in long sessions. They shuffled nothing, so ignore them.
        with suppress(Py4JJavaError):
            metrics.append(figure(status_store.lastStageAttempt(stage_id)))


@contextmanager
def settings(spark, values: dict):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Floats use rtol=1e-9; NaN is not null."""
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {name}"


def _normalize_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sort_rows(rows: pa.Table) -> pa.Table:
    non_float_cols = {
        f.name: rows[f.name] for f in rows.schema if not pa.types.is_floating(f.type)
    }
    rounded_float_cols = {
        name: rows[name].cast(pa.float32(), safe=False)
        for name in rows.column_names
        if name not in non_float_cols
    }
    sort_keys = pa.table(non_float_cols | rounded_float_cols)
    return rows.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
