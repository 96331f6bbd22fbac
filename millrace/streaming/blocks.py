"""Streaming count-based windows (blocks) in arrival order. Samples are never considered late.

The state holds each series' incomplete block. If a series has none, its last sample is retained as a marker
so that row numbering continues from it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators import anonymize, windows
from millrace.operators.downsample import (
    CountPolicy,
    summarize_blocks,
    union_passthrough_samples,
)
from millrace.operators.mask_policy import MaskPolicy
from millrace.operators.ordering import Ordering, ScanFrame, max_scan, total
from millrace.operators.policies import ENTRY_COLUMN, SensorPolicy, entry
from millrace.operators.relational import union_all
from millrace.readings import SERIES_KEY, arrival_order, bare
from millrace.session import materialize
from millrace.streaming.state import StateStore

OPEN_BLOCKS_STATE = "open_blocks"


def downsample_batch(
    batch: DataFrame, policy: CountPolicy, state: StateStore
) -> DataFrame:
    """Return the downsampled readings for the blocks completed by this micro-batch, plus passthrough samples."""
    numbered = _assign_row_numbers(
        policy.only(batch, policy.aggregates), policy, "size", state
    )
    return union_passthrough_samples(summarize_blocks(numbered, policy), batch, policy)


def anonymize_batch(
    batch: DataFrame, policy: MaskPolicy, seed: str | None, state: StateStore
) -> DataFrame:
    """Return the anonymized readings for this micro-batch. Samples in incomplete blocks stay in the checkpoint."""
    policy.check_seed(seed)
    numbered = _assign_row_numbers(
        policy.only(batch, anonymize.BLOCK_MASK_METHODS), policy, "block", state
    )
    masked_dfs = [
        anonymize.mask_blocks(numbered, policy, seed),
        anonymize.mask_samples(batch, policy),
    ]
    return union_all(bare(df) for df in masked_dfs)


def _assign_row_numbers(
    batch: DataFrame, policy: SensorPolicy, size_field: str, state: StateStore
) -> DataFrame:
    """Return the buffered and new samples with `row_no` and `n_rows`, counted per series from the stream's start."""
    df = bare(batch)
    columns = df.columns
    df = df.withColumns(
        {"row_no": F.lit(None).cast("bigint"), "is_marker": F.lit(False)}
    )
    if (state_df := state.load(OPEN_BLOCKS_STATE)) is not None:
        df = union_all([df, state_df])

    is_new = F.col("row_no").isNull().cast("int")
    df = Ordering(df, SERIES_KEY, arrival_order(df)).scan(
        df,
        n_before=max_scan(F.coalesce("row_no", F.lit(0)), ScanFrame.WHOLE),
        new_no=total(is_new),
        n_new=total(is_new, ScanFrame.WHOLE),
    )
    df = materialize(
        df.select(
            *columns,
            "is_marker",
            F.coalesce("row_no", F.col("n_before") + F.col("new_no")).alias("row_no"),
            (F.col("n_before") + F.col("n_new")).alias("n_rows"),
        )
    )

    is_processed = F.col("is_marker") | windows.in_full_block(
        entry(size_field)
    ).eqNullSafe(True)
    next_state = policy.attach(df).filter(
        ~is_processed | (F.col("row_no") == F.col("n_rows"))
    )
    state.save(
        OPEN_BLOCKS_STATE,
        next_state.withColumn("is_marker", is_processed).drop(ENTRY_COLUMN, "n_rows"),
    )
    return df.filter(~F.col("is_marker"))
