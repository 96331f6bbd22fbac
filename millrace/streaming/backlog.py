"""Splitting of a large micro-batch into loads by arrival sequence range, so that a failure replays only one load.

Splitting by file would not work, because file order does not reflect the arrival order of the rows.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.files import Files, escape_glob
from millrace.sinks.tables import Load, Table

ROWS_PER_LOAD_CONF = "spark.millrace.rowsPerLoad"
_RANGE_COLUMN = "arrival_range"


def split_into_loads(
    batch: DataFrame, batch_id: int, arrival_col: str | None, staging_dir: str
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the batch's unfinished loads in arrival order, continuing the load numbering from earlier batches.

    A batch with more than `ROWS_PER_LOAD_CONF` rows is written to `staging_dir` once, partitioned into ranges of
    about that size, so a replay sees the same ranges. A load is marked finished when the next one is requested.
    """
    spark = batch.sparkSession
    fs = Files(spark, staging_dir)
    staging_table = Table(spark, staging_dir, [_RANGE_COLUMN])
    batch_load = Load("batch", str(batch_id))
    rows_per_load = spark.conf.get(ROWS_PER_LOAD_CONF, None)
    start_marker = f"{staging_dir}/started-{batch_id}"
    if (
        arrival_col
        and rows_per_load
        and not fs.exists(start_marker)
        and (n_ranges := math.ceil(batch.count() / int(rows_per_load))) > 1
    ):
        bounds = batch.agg(
            F.percentile_approx(arrival_col, [n / n_ranges for n in range(1, n_ranges)])
        ).first()[0]
        lower_bounds = F.filter(
            F.lit(sorted(set(bounds))), lambda bound: bound < F.col(arrival_col)
        )
        staging_table.write(
            batch.withColumn(_RANGE_COLUMN, F.size(lower_bounds)), batch_load
        )
    # A batch that started unsplit must also be replayed unsplit, even if the setting has changed since.
    fs.write_text(start_marker, "")

    marker_batch_ids = [
        int(marker.rsplit("-", 2)[1])
        for marker in fs.glob(f"{escape_glob(staging_dir)}/finished-*")
    ]
    first_load_id = batch_id + sum(
        marker_batch_id < batch_id for marker_batch_id in marker_batch_ids
    )
    if not staging_table.has(batch_load):
        yield first_load_id, batch
        return
    partition_paths = fs.glob(
        f"{escape_glob(staging_table.folder_of(batch_load))}/{_RANGE_COLUMN}=*"
    )
    range_ids = sorted(int(path.rpartition("=")[2]) for path in partition_paths)
    for i in range(marker_batch_ids.count(batch_id), len(range_ids)):
        yield first_load_id + i, staging_table.read_load(batch_load).filter(
            F.col(_RANGE_COLUMN) == range_ids[i]
        ).drop(_RANGE_COLUMN)
        if i + 1 < len(range_ids):
            fs.write_text(f"{staging_dir}/finished-{batch_id}-{i}", "")
