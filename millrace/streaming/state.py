"""Versioned state that a streaming step persists between micro-batches.

Each micro-batch reads the version saved by the previous batch and saves its own. A replayed batch therefore
starts from the same state as its first attempt.
"""

import json
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from millrace.files import Files
from millrace.sinks.tables import Load, Table


@dataclass(frozen=True)
class StateStore:
    """The state stored under `path`, scoped to micro-batch `batch_id`.

    `written` tracks the paths saved by the current run of the stream. Only those are ever deleted.
    """

    spark: SparkSession
    path: str
    batch_id: int
    written: dict[int, list[str]] = field(default_factory=dict)

    def part(self, name: str) -> Self:
        return replace(self, path=f"{self.path}/{name}")

    def load(self, name: str) -> DataFrame | None:
        """Return the state saved by the previous batch, or None if this step has not run before."""
        table = self.table(name)
        previous_version = _version(self.batch_id - 1)
        if table.has(previous_version):
            return table.read_load(previous_version)
        if any(int(load.key) < self.batch_id for load in table.loads()):
            raise RuntimeError(
                f"{table.path} lacks the state of batch {self.batch_id - 1}"
            )
        return None

    def save(self, name: str, df: DataFrame) -> None:
        table = self.table(name)
        version = _version(self.batch_id)
        if not table.has(version):
            table.write(df.hint("rebalance"), version)
            self.written.setdefault(self.batch_id, []).append(table.folder_of(version))

    def recall(self, name: str) -> Any:
        """Return the value that the previous batch stored with `note`, or None."""
        fs = Files(self.spark, self.path)
        path = f"{self.path}/{name}/{self.batch_id - 1}.json"
        return json.loads(fs.read_text(path)) if fs.exists(path) else None

    def note(self, name: str, value: Any) -> None:
        """Store a small value as JSON, versioned per batch like `save`."""
        fs = Files(self.spark, self.path)
        path = f"{self.path}/{name}/{self.batch_id}.json"
        if not fs.exists(path):
            fs.write_whole(path, json.dumps(value))
            self.written.setdefault(self.batch_id, []).append(path)

    def drop_outdated(self) -> None:
        """Delete the versions written by this run that are no longer needed to replay the current batch."""
        for batch_id in [
            batch_id for batch_id in self.written if batch_id < self.batch_id - 1
        ]:
            for path in self.written.pop(batch_id):
                Files(self.spark, path).remove(path)

    def table(self, name: str) -> Table:
        """Return a table under the state path. Loads that a step appends to it directly are never deleted."""
        return Table(self.spark, f"{self.path}/{name}")


def _version(batch_id: int) -> Load:
    return Load("batch", str(batch_id))
