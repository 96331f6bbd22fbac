"""Helpers for building landing zones and test rows."""

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.readings import READING_COLUMNS, clean_readings
from millrace.sources import landed

SCHEMAS = landed.SCHEMAS | {"mqtt_mappings_next": landed.SCHEMAS["mqtt_mappings"]}
# Not on a five-second boundary, so that anchored and clock-aligned windows differ.
START = datetime(2024, 3, 5, 9, 0, 2, tzinfo=timezone.utc)


class LandingData:
    """A directory of landing tables, with an in-memory copy of their rows."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)
        self._rows = defaultdict(list)

    def deliver(self, table, rows, name=None):
        """Write `rows` to `table` as the next Parquet part file, or as the file `name` if given."""
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        name = name or f"part-{len(list(table_dir.iterdir())):04d}"
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[table]), table_dir / f"{name}.parquet"
        )
        self._rows[table] += rows

    def __getitem__(self, table):
        """Return the rows of `table` in arrival order."""
        first_column = SCHEMAS[table].split()[0]
        return sorted(self._rows[table], key=lambda row: row[first_column])

    def sql(self, query):
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for table in self._rows:
                connection.read_parquet(
                    f"{self.path}/{table}.parquet/*.parquet"
                ).create_view(table)
            return connection.sql(query).to_arrow_table().to_pylist()


def create_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def create_df(spark, rows, schema):
    """Create a DataFrame from dictionaries; `schema` is a landing table name or a DDL string."""
    return spark.createDataFrame(create_arrow_table(rows, SCHEMAS.get(schema, schema)))


def create_readings_df(spark, rows):
    return clean_readings(
        create_df(spark, add_sequence_numbers(rows), "readings")
    ).select(*READING_COLUMNS)


def at(seconds):
    return START + timedelta(seconds=seconds)


def offset(ts):
    return (ts - START).total_seconds()


def format_timestamp(seconds):
    return at(seconds).strftime("%Y-%m-%dT%H:%M:%S.%f")


def make_reading(seconds, value, sensor="s", device="d", **overrides):
    """Build a readings row without `seq`. A string value goes to `value_raw` and leaves `value` null."""
    return {
        "device_id": device,
        "sensor": sensor,
        "ts": None if seconds is None else at(seconds),
        "value": None if value is None or isinstance(value, str) else float(value),
        "value_raw": None if value is None else str(value),
        "metadata": None,
        "landed_at": at(0),
    } | overrides


def make_series(values, sensor="s", device="d"):
    """Build a series with one reading per second."""
    return [
        make_reading(second, value, sensor, device)
        for second, value in enumerate(values)
    ]


def sample(seconds, value):
    return {"timestamp": format_timestamp(seconds), "value": value}


def message(payload, topic="t", key="k"):
    """Build a message row without `msg_id`. Payloads other than strings and None are serialized as JSON."""
    serialized = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    return {"topic": topic, "msg_key": key, "payload": serialized, "landed_at": at(0)}


def add_sequence_numbers(rows, column="seq", first=1):
    return [{column: seq} | row for seq, row in enumerate(rows, start=first)]


def local(path):
    return Path(path.removeprefix("file:"))


def received(workspace):
    """Return the records that a file-based sender wrote to the workspace's `webhook` directory."""
    files = (local(workspace.root) / "webhook").glob("*.json")
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
