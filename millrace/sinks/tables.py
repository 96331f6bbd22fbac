"""Parquet tables with idempotent, exactly-once loads.

Spark's append mode duplicates rows when a job is rerun, and overwrite mode loses them when a job fails
midway. Instead, each attempt writes a new subfolder and adds a commit marker once it finishes. Readers see only
committed folders, and a load that is already committed is skipped. Data is never modified in place.
"""

import json
import time
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.files import Files, escape_glob
from millrace.operators.relational import latest_per_key

COMMIT_MARKER = "_COMMITTED"
SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Load:
    """An idempotent unit of work: the same `writer` and `key` always identify the same rows.

    A `complete` load is a full snapshot of its writer's rows and supersedes that writer's earlier loads.
    """

    writer: str
    key: str
    complete: bool = False

    def new_folder(self) -> str:
        """Generate a folder name that sorts chronologically."""
        return f"load={time.time_ns():020d}~{self.writer}~{self.key}~{'all' if self.complete else 'more'}"

    @staticmethod
    def of_folder(folder: str) -> "Load":
        _, writer, key, load_type = folder.rsplit("~", 3)
        return Load(writer, key, load_type == "all")


class Table:
    """A table stored as a sequence of immutable loads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.path = path
        self._partition_by = list(partition_by)
        self._format = file_format
        self._files = Files(spark, path)

    def write(self, df: DataFrame, load: Load) -> None:
        """Write `df` unless this load is already committed."""
        if self.has(load):
            return
        folder = f"{self.path}/{load.new_folder()}"
        self._save(df, folder)
        self._files.write_text(f"{folder}/{SCHEMA_FILE}", df.schema.json())
        self._files.write_text(f"{folder}/{COMMIT_MARKER}", "")

    def has(self, load: Load) -> bool:
        return self.folder_of(load) is not None

    def folder_of(self, load: Load) -> str | None:
        # A complete load may have been superseded, and detecting that requires listing all of its writer's loads.
        return self._folders(load.writer, "*" if load.complete else load.key).get(load)

    def loads(self, writer: str = "*") -> list[Load]:
        """List the active (committed and not superseded) loads of one writer or all writers, oldest first."""
        return list(self._folders(writer))

    def read(self, loads: Collection[Load] | None = None) -> DataFrame:
        """Read the table, optionally restricted to the given `loads`."""
        folders = self._folders()
        selected_loads = folders.keys() if loads is None else set(loads)
        return self._merged(
            {load: folder for load, folder in folders.items() if load in selected_loads}
        )

    def read_load(self, load: Load) -> DataFrame:
        folder = self.folder_of(load)
        return self._scan([folder] if folder else []).drop("load")

    def compact(self, max_loads: int = 1) -> None:
        """Compact each writer's loads into one complete load if it has more than `max_loads`.

        Must not run concurrently with writes. A compacted load is still skipped if it is replayed, but `loads` no
        longer lists it.
        """
        for writer in dict.fromkeys(load.writer for load in self.loads()):
            if len(self.loads(writer)) > max_loads:
                df = (
                    self._rows_of(writer)
                    .drop("load")
                    .hint("rebalance", *self._partition_by)
                )
                Table.write(
                    self, df, Load(writer, f"compacted-{time.time_ns()}", complete=True)
                )

    def _rows_of(self, writer: str) -> DataFrame:
        return self._scan(list(self._folders(writer).values()))

    def _save(self, df: DataFrame, folder: str) -> None:
        df.write.partitionBy(*self._partition_by).save(folder, self._format)

    def _merged(self, folders: dict[Load, str]) -> DataFrame:
        return self._scan(list(folders.values())).drop("load")

    def _folders(self, writer: str = "*", key: str = "*") -> dict[Load, str]:
        active_folders: dict[Load, str] = {}
        for marker in self._files.glob(
            f"{escape_glob(self.path)}/load=*~{writer}~{key}~*/{COMMIT_MARKER}"
        ):
            folder = marker.removesuffix(f"/{COMMIT_MARKER}")
            load = Load.of_folder(folder)
            if load.complete:
                active_folders = {
                    other: path
                    for other, path in active_folders.items()
                    if other.writer != load.writer
                }
            active_folders.setdefault(load, folder)
        return active_folders

    def _schema(self, folders: list[str]) -> StructType:
        if not folders:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return StructType.fromJson(
            json.loads(self._files.read_text(f"{folders[-1]}/{SCHEMA_FILE}"))
        )

    def _scan(self, folders: list[str], schema: StructType | None = None) -> DataFrame:
        """Read the given load `folders`, adding the load's folder name as the `load` column.

        If `schema` is given, `folders` may also be subfolders of a load.
        """
        schema = StructType([*(schema or self._schema(folders))]).add("load", "string")
        reader = (
            self.spark.read.format(self._format)
            .schema(schema)
            .option("basePath", self.path)
        )
        return reader.load([escape_glob(folder) for folder in folders]).select(
            *schema.names
        )


class KeyedTable(Table):
    """A table with one row per `key`. Writes are upserts: the highest `version` wins, and the later load breaks ties.

    Versions are merged on read, so the cost of an upsert depends only on the rows it writes. Filters on
    key columns are pushed down below the merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by)
        self._key = [*key, *(name for name in partition_by if name not in key)]
        self._version = list(version)

    def write(self, df: DataFrame, load: Load) -> None:
        """Upsert `df`. If the table has no `version` columns, the keys in `df` must be unique."""
        super().write(
            latest_per_key(df, self._key, self._version) if self._version else df, load
        )

    def versions(self) -> DataFrame:
        """Return all row versions, including superseded ones, for callers that deduplicate in their own aggregation."""
        return super()._merged(self._folders())

    def _rows_of(self, writer: str) -> DataFrame:
        """Return only the writer's rows that are the latest for their key across all writers.

        Otherwise, superseded rows rewritten to a new load would win ties against other writers' later rows.
        """
        latest_df = self._latest(self._scan(list(self._folders().values())))
        return latest_df.filter(F.split("load", "~")[1] == writer)

    def _merged(self, folders: dict[Load, str]) -> DataFrame:
        df = self._scan(list(folders.values()))
        return (self._latest(df) if len(folders) > 1 else df).drop("load")

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._key, [*self._version, "load"])
