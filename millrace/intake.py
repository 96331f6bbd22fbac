"""Incremental ingestion: load only unprocessed files and deduplicate rows against previous loads."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.files import Files, escape_glob
from millrace.seen import SeenIds, collect_buckets
from millrace.sinks.tables import Load
from millrace.sinks.workspace import Output, Workspace
from millrace.sources import landed

Handler = Callable[[DataFrame, Output], object]


def load_new_files(
    workspace: Workspace, writer: str, data_dir: str, table: str, handler: Handler
) -> None:
    """Call `handler` with the rows of a landing table that `writer` has not yet processed, as an incremental load.

    Only new and modified files are read, and the output is appended to previous loads, so the landing area can be
    cleared between runs. An interrupted load is completed first, using whichever of its files still exist.
    """
    spark = workspace.spark
    fs = workspace.files
    manifest_dir = f"{workspace.root}/intake/{writer}"
    (path,) = landed.paths(data_dir, table)
    manifests = fs.glob(f"{escape_glob(manifest_dir)}/*.json")
    new_files = set(Files(spark, path).versions(path).items())
    # Read one manifest at a time so memory usage does not grow with the full ingestion history.
    for manifest in manifests:
        new_files.difference_update(json.loads(fs.read_text(manifest)).items())
    if new_files or not manifests:
        manifests.append(f"{manifest_dir}/{len(manifests):08d}.json")
        fs.write_whole(manifests[-1], json.dumps(dict(sorted(new_files))))

    for load_index in range(
        len(fs.glob(f"{escape_glob(manifest_dir)}/*.done")), len(manifests)
    ):
        file_versions = json.loads(fs.read_text(manifests[load_index])).items()
        paths = [
            file
            for file, version in file_versions
            if (file, version) in new_files or _version(spark, file) == version
        ]
        rows = spark.read.schema(landed.SCHEMAS[table]).parquet(
            *map(escape_glob, paths)
        )
        out = Output(workspace, Load(writer, f"delivery{load_index}"))
        with unseen(rows, rows.columns[0], out) as new_rows:
            handler(new_rows, out)
        fs.write_text(f"{manifest_dir}/{load_index:08d}.done", "")


@contextmanager
def unseen(rows: DataFrame, id_column: str, out: Output) -> Iterator[DataFrame]:
    """Yield the rows not ingested by this writer's previous loads, and mark them as seen if the block succeeds.

    The deduplication key is the arrival sequence number plus a content hash, because producers that share a topic
    number their messages independently. Keys never expire, so duplicates and first deliveries can arrive arbitrarily
    late. Only the `SeenIds` entries near the incoming IDs are read.
    """
    content_hash = F.xxhash64(*(name for name in rows.columns if name != "landed_at"))
    keys_df = rows.select(F.col(id_column).alias("_id"), content_hash.alias("_content"))
    if not (buckets := collect_buckets(keys_df)):
        yield rows
        return
    state_dir = (
        out.state.path
        if out.state
        else f"{out.workspace.root}/intake/{out.load.writer}"
    )
    seen_index = SeenIds(rows.sparkSession, f"{state_dir}/seen")
    if (seen_df := seen_index.near(buckets)) is not None:
        seen_df = seen_df.filter(F.col("_load") != out.load.key)
        rows = rows.join(
            seen_df,
            (F.col(id_column) == F.col("_id")) & (content_hash == F.col("_content")),
            "left_anti",
        )
        keys_df = keys_df.join(seen_df, keys_df.columns, "left_anti")
        buckets = collect_buckets(keys_df)
    yield rows
    if buckets:
        seen_index.add(keys_df.withColumn("_load", F.lit(out.load.key)), buckets)


def _version(spark: SparkSession, file_path: str) -> str | None:
    fs = Files(spark, file_path)
    return fs.versions(file_path).get(file_path) if fs.exists(file_path) else None
