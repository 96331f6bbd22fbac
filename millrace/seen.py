"""An index of the sequence IDs a consumer has seen, bucketed so that lookup cost does not grow with history.

IDs are stored in plain Parquet directories `bits=<k>/bucket=<id div 2^k>`. A lookup computes the buckets for its
own IDs and reads only those, without listing the others, so a duplicate of a year-old message reads just one old
bucket. Counters are dense and timestamps are sparse, so each load uses the smallest k that keeps it within
`BUCKETS_PER_LOAD` buckets.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.files import Files, escape_glob

BUCKET_BITS = range(12, 64, 4)
BUCKETS_PER_LOAD = 16
# Above this many buckets of one size, a directory listing is cheaper than an existence check per bucket.
_MAX_PROBES = 256
_SCHEMA = "_id bigint, _content bigint, _load string"

# Maps a bucket size in bits to the buckets covering a set of IDs. Sizes with too many buckets are omitted.
Buckets = dict[int, list[int]]


class SeenIds:
    """Stores each seen `_id` with its content hash (`_content`) and the load that ingested it (`_load`)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._files = Files(spark, path)
        self.path = path

    def add(self, ids: DataFrame, buckets: Buckets) -> None:
        """Append `ids`, which must fall in `buckets`. Repeated or partial writes of a load are safe."""
        bits = min(
            bits
            for bits, bucket_ids in buckets.items()
            if len(bucket_ids) <= BUCKETS_PER_LOAD
        )
        bucketed = ids.withColumn(
            "bucket", F.shiftright("_id", bits)
        ).sortWithinPartitions("bucket", "_id")
        bucketed.write.partitionBy("bucket").parquet(
            f"{self.path}/bits={bits}", mode="append"
        )

    def near(self, buckets: Buckets) -> DataFrame | None:
        """Read the rows in `buckets`, or return None if none exist. A range filter skips row groups in wide buckets."""
        bucket_dirs = []
        for bits_dir in self._files.glob(f"{escape_glob(self.path)}/bits=*"):
            bucket_ids = buckets.get(int(bits_dir.rpartition("=")[2]))
            if bucket_ids is None:
                bucket_dirs += self._files.glob(f"{escape_glob(bits_dir)}/bucket=*")
            else:
                bucket_dirs += filter(
                    self._files.exists,
                    (f"{bits_dir}/bucket={bucket}" for bucket in bucket_ids),
                )
        if not bucket_dirs:
            return None
        reader = self._spark.read.schema(_SCHEMA).option("recursiveFileLookup", True)
        return reader.parquet(*map(escape_glob, bucket_dirs)).filter(
            _bucket_range_filter(*min(buckets.items()))
        )


def collect_buckets(ids: DataFrame) -> Buckets:
    """Collect a bounded number of `_id` buckets per bucket size to the driver. Empty input yields an empty dict."""
    distinct_buckets = ids.select(
        F.posexplode(F.array(*(F.shiftright("_id", bits) for bits in BUCKET_BITS)))
    ).distinct()
    ranked = distinct_buckets.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy("pos").orderBy("col"))
    )
    rows = (
        ranked.filter(F.col("rank") <= _MAX_PROBES + 1)
        .groupBy("pos")
        .agg(F.collect_set("col"))
        .collect()
    )
    return {
        BUCKET_BITS[pos]: sorted(bucket_ids)
        for pos, bucket_ids in rows
        if len(bucket_ids) <= _MAX_PROBES
    }


def _bucket_range_filter(bits: int, buckets: list[int]) -> Column:
    """Build a predicate with one `_id` range for each run of consecutive buckets."""
    starts, ends = (
        [bucket for bucket in buckets if bucket + offset not in buckets]
        for offset in (-1, 1)
    )
    ranges = (
        F.col("_id").between(start << bits, (end + 1 << bits) - 1)
        for start, end in zip(starts, ends)
    )
    return reduce(or_, ranges)
