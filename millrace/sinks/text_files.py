"""Tables that store each row as a separate text file."""

import uuid
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from millrace.sinks.tables import Table
from millrace.sinks.workspace import Workspace


class TextFileTable(Table):
    """Writes rows with a unique `file` name and its `content`. Use `folder_of` to locate a load's files.

    Spark's writer cannot set file names, so it creates a `file=<name>` partition folder for each file. On a mounted
    file system it also adds a checksum file and, without Hadoop's native library, spawns a process to set permissions
    on all three. That overhead far exceeds the cost of writing a small file, so on mounted file systems the tasks
    write the files directly.
    """

    def __init__(self, workspace: Workspace, name: str):
        super().__init__(workspace.spark, workspace.table(name).path, ["file"], "text")

    def _save(self, df: DataFrame, folder: str) -> None:
        local_path = self._files.mounted(folder)
        if local_path is None:
            super()._save(df, folder)
            return

        def write_partition(rows: Iterable[Row]) -> None:
            # Write to a temporary file and rename it atomically, so task retries are safe.
            temp_path = Path(local_path, f"_pending-{uuid.uuid4().hex}")
            for name, content in rows:
                temp_path.write_bytes(content or b"")
                temp_path.replace(temp_path.with_name(name))

        self._files.make_folder(folder)
        df.select("file", F.col("content").cast("binary")).foreachPartition(
            write_partition
        )
