"""Utilities for listing directories and writing small files on any file system available to the Spark session."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Thin wrapper around the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the scheme, so it resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def mounted(self, path: str) -> str | None:
        """Return the local OS path, or None if `path` is not on a locally mounted file system."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def fingerprint(self, path: str) -> str:
        """Return a string that changes when files are added under `path` or its contents are replaced."""
        summary = self._system.getContentSummary(self._path(path))
        modified_at = self._system.getFileStatus(self._path(path)).getModificationTime()
        return f"{path} {summary.getFileCount()} {summary.getLength()} {modified_at}"

    def versions(self, path: str) -> dict[str, str]:
        """Map each file at or under `path` to its size and modification time, skipping hidden files as Spark does."""
        file_versions = {}
        for status in self._system.listStatus(self._path(path)):
            child_path = status.getPath().toString()
            if child_path.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                file_versions |= self.versions(child_path)
            else:
                file_versions[child_path] = (
                    f"{status.getLen()} {status.getModificationTime()}"
                )
        return file_versions

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_whole(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and then renaming it."""
        self.write_text(f"{path}.pending", text)
        self.rename(f"{path}.pending", path)

    def rename(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)
