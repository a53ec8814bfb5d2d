"""Helpers for starting Spark, building small inputs and comparing results."""

import json
import math
import os
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tallybrook.session import build_session
from tallybrook.sources import schemas
from tallybrook.sources.tables import TABLES

NOON = datetime(2024, 3, 4, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SPARK_NAMES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "DOUBLE[]": "array<double>",
}


def start_session(shared_folder):
    """Start a local SparkSession that retries a failed task once.

    The session time zone is far from UTC to expose time-zone-dependent behaviour.
    """
    settings = {
        "spark.checkpoint.dir": str(shared_folder),
        "spark.sql.warehouse.dir": str(shared_folder / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    spark = build_session("local[*,2]", settings)
    spark.sparkContext.setLogLevel("FATAL")
    return spark


def data_dir(scale):
    """Return the test data directory for scale factor ``scale``, such as 'sf0.01'."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect_duckdb(folder):
    """Open a DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(result_df, folder, sql):
    """Assert that ``result_df`` has the same schema and rows as DuckDB's result for ``sql``."""
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        types = [
            _SPARK_NAMES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, types, strict=True))
        assert_rows_equal(result_df, expected.fetchall())


def assert_rows_equal(actual, expected):
    """Assert that both inputs have the same rows, ignoring order, with a float tolerance of 1e-9."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    for got, wanted in zip(actual, expected, strict=True):
        assert _values_match(got, wanted), f"{got} != {wanted}"


def create_df(spark, rows, schema):
    """Create a DataFrame from tuples, with ``schema`` given as 'name type, name type'."""
    types = dict(column.split() for column in schema.split(", "))
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(records, types), schemas.to_ddl(types))


def add_parquet_file(folder, records, columns):
    """Write ``records``, given as dictionaries, to a new Parquet file in ``folder``."""
    _write_file_atomically(
        folder,
        "parquet",
        lambda path: pq.write_table(_to_arrow_table(records, columns), path),
    )


def add_to_table(folder, table_name, records):
    """Append ``records`` as a new file to the table ``table_name`` under ``folder``."""
    add_parquet_file(folder / f"{table_name}.parquet", records, TABLES[table_name])


def add_csv_file(folder, *lines):
    """Write ``lines`` to a new CSV file in ``folder``."""
    text = "".join(f"{line}\n" for line in lines)
    _write_file_atomically(
        folder, "csv", lambda path: path.write_text(text, encoding="utf-8")
    )


def uncommit_last_batch(output):
    """Delete the latest commit from every streaming checkpoint under ``output``.

    This simulates a crash after the last batch was written but before it was committed.
    """
    for commits_dir in Path(output).rglob("_checkpoint/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        (commits_dir / f".{latest_commit.name}.crc").unlink(missing_ok=True)


@contextmanager
def in_background(spark, job):
    """Run a streaming ``job`` in a thread; on exit, drain and stop its queries, then wait for it."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job)
        try:
            yield
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
        future.result(timeout=60)


def wait_until(condition, timeout_seconds=60):
    """Poll until ``condition`` is true, ignoring AnalysisException as a table may not exist yet."""
    deadline = time.monotonic() + timeout_seconds
    while time.monotonic() < deadline:
        with suppress(AnalysisException):
            if condition():
                return
        time.sleep(0.2)
    raise AssertionError(f"still not so after {timeout_seconds} seconds")


def make_mortality_record(country="A", cases="1", population="100", **overrides):
    """Build a synthetic mortality record with string values."""
    defaults = {
        "country": country,
        "year": "2009",
        "sex": "female",
        "age": "15-24 years",
    }
    return {**defaults, "suicides_no": cases, "population": population, **overrides}


def make_message(message_id, value, sent_at=NOON, received_at=None):
    """Build a synthetic message, serializing ``value`` as JSON if it is a dictionary."""
    return {
        "message_id": message_id,
        "shard": message_id % 2,
        "shard_offset": message_id // 2,
        "sent_at": sent_at,
        "received_at": received_at or sent_at,
        "value": json.dumps(value).encode() if isinstance(value, dict) else value,
    }


def make_movie(row_id, **overrides):
    """Build a synthetic movie record."""
    defaults = {
        "id": f"m{row_id}",
        "name": f"Film {row_id}",
        "rating": 5.0,
        "metascore": 50.0,
    }
    defaults |= {"vote_count": 10.0, "genre": "Drama  ", "gross": "1.5", "year": 2000.0}
    return {"row_id": row_id, **defaults, "landed_at": NOON, **overrides}


def make_vehicle(row_id, **overrides):
    """Build a synthetic vehicle record."""
    values = ("Acme", "One", "Compact", 2.0, 4, "M6", "X", 9.0, 7.0, 8.0, 35.0, 190)
    defaults = dict(zip(schemas.VEHICLES, values, strict=True))
    return {"row_id": row_id, **defaults, "landed_at": NOON, **overrides}


def _write_file_atomically(folder, extension, write_fn):
    """Write to a hidden file, then rename it, so a running stream never reads a partial file."""
    folder.mkdir(parents=True, exist_ok=True)
    temp_path = folder / f".{uuid.uuid4().hex}"
    write_fn(temp_path)
    temp_path.rename(folder / f"{len(list(folder.iterdir())):04d}.{extension}")


def _to_arrow_table(records, columns):
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()])
    return pa.Table.from_pylist(list(records), schema)


def _sort_rows(rows):
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted((tuple(row) for row in rows), key=_sort_key)


def _sort_key(row):
    """Build a sort key with exact values first, so floating-point error does not affect order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    float_values = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]
    return exact_values, float_values, repr(row)


def _values_match(got, wanted):
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
