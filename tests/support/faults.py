"""Fault injection helpers for simulating a crash before commit and verifying file pruning."""

from contextlib import contextmanager

import pyarrow.parquet as pq

from millrace.files import Files
from millrace.seen import SeenIds
from millrace.sinks.tables import COMMIT_MARKER

_original_write_text = Files.write_text
_original_add_ids = SeenIds.add
_commits_left = {}


class SimulatedCrash(Exception):
    """Raised to simulate the process terminating."""


@contextmanager
def stop_before_commit(workspace, folder, after=0):
    """Let `after` loads of the table in `folder` commit, then crash the next between writing its files and committing."""
    table_key = (f"{workspace.root}/", f"/{folder}/load=")
    _commits_left[table_key] = after
    try:
        yield
    finally:
        del _commits_left[table_key]


@contextmanager
def unreadable(files):
    """Temporarily overwrite the files with zeros, so that a job fails if it opens one."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


def find_unneeded_files(folder, predicate):
    """Return the Parquet files under `folder` in which no row matches `predicate`."""
    files = folder.glob("**/*.parquet")
    return [
        file
        for file in files
        if not any(map(predicate, pq.ParquetFile(file).read().to_pylist()))
    ]


def write_or_stop(files, path, text):
    """Test replacement for `Files.write_text` that can inject a crash on commit."""
    _count_commit(path)
    _original_write_text(files, path, text)


def add_or_stop(seen, ids, buckets):
    """Test replacement for `SeenIds.add` that counts each call as a commit to the index directory."""
    _count_commit(f"{seen.path}/load=/{COMMIT_MARKER}")
    _original_add_ids(seen, ids, buckets)


def _count_commit(path):
    for root, folder in list(_commits_left):
        if path.startswith(root) and folder in path and path.endswith(COMMIT_MARKER):
            if not _commits_left[root, folder]:
                raise SimulatedCrash("stopped on purpose")
            _commits_left[root, folder] -= 1
