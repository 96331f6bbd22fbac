"""Anonymize readings per sensor: withhold, downsample, threshold, add noise, bin or pass through."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import bins, noise
from millrace.operators import windows
from millrace.operators.mask_policy import (
    BINS,
    BLOCK_NOISE,
    EVEN_BINS,
    MEAN,
    THIN,
    THRESHOLD,
    UNIFORM_NOISE,
    MaskPolicy,
)
from millrace.operators.policies import PASS, WITHHOLD, entry
from millrace.operators.relational import union_all
from millrace.readings import SERIES_KEY, time_order, with_value

# Block methods emit one block of samples at a time; sample methods mask each sample independently.
BLOCK_MASK_METHODS = (THIN, THRESHOLD, UNIFORM_NOISE, BLOCK_NOISE)
SAMPLE_MASK_METHODS = (PASS, BINS, EVEN_BINS)


def anonymize(
    readings: DataFrame, policy: MaskPolicy, seed: str | None = None
) -> DataFrame:
    """Apply `policy` and return the shareable readings, with `block_no` added for block methods.

    Block methods withhold the trailing incomplete block of each series. Only their sensors require a shuffle.
    """
    policy.check_seed(seed)
    parts = []
    if any(method in BLOCK_MASK_METHODS for method in policy.methods):
        parts.append(
            mask_blocks(
                windows.with_row_numbers(policy.only(readings, BLOCK_MASK_METHODS)),
                policy,
                seed,
            )
        )
    if not parts or any(method in SAMPLE_MASK_METHODS for method in policy.methods):
        parts.append(mask_samples(readings, policy))
    return union_all(parts).select(*readings.columns, "block_no")


def anonymize_by_time(
    readings: DataFrame, policy: MaskPolicy, width: int, seed: str | None = None
) -> DataFrame:
    """Like `anonymize`, but emit samples when their time window of `width` microseconds closes.

    Windows replace blocks, and `window_start` is added. Thinning still counts rows across the whole series.
    """
    policy.check_seed(seed)
    windowed = windows.with_time_windows(policy.without(readings, [WITHHOLD]), width)
    closed_rows = windowed.filter(windows.is_closed()).withColumn(
        "window_start", windows.window_start()
    )
    parts = [mask_windows(closed_rows, policy, seed)]
    if THIN in policy.methods:
        parts.append(
            mask_blocks(
                windows.with_row_numbers(policy.only(closed_rows, [THIN])), policy, seed
            )
        )
    return union_all(part.select(*readings.columns, "window_start") for part in parts)


def mask_windows(
    closed_rows: DataFrame, policy: MaskPolicy, seed: str | None
) -> DataFrame:
    """Apply every method except thinning to its sensors. The input must be complete time windows with `window_no`."""
    block_columns = {
        "block_no": F.col("window_no"),
        "row_no": F.lit(None).cast("bigint"),
    }
    return _apply_masks(
        policy.attach(
            policy.without(closed_rows, [THIN, WITHHOLD]).withColumns(block_columns)
        ),
        policy,
        seed,
    )


def mask_blocks(
    numbered_rows: DataFrame, policy: MaskPolicy, seed: str | None
) -> DataFrame:
    """Apply `BLOCK_MASK_METHODS` to samples that have `row_no` and `n_rows` columns."""
    return _apply_masks(
        windows.filter_full_blocks(policy.attach(numbered_rows), entry("block")),
        policy,
        seed,
    )


def mask_samples(readings: DataFrame, policy: MaskPolicy) -> DataFrame:
    """Apply `SAMPLE_MASK_METHODS` to their sensors. This is a stateless projection, so it also works on streams."""
    rows = policy.attach(policy.only(readings, SAMPLE_MASK_METHODS))
    methods = [method for method in policy.methods if method in SAMPLE_MASK_METHODS]
    return _replace_values(rows, methods, seed=None).withColumn(
        "block_no", F.lit(None).cast("bigint")
    )


def _apply_masks(rows: DataFrame, policy: MaskPolicy, seed: str | None) -> DataFrame:
    block_stats = dict.fromkeys(("_mean", "_spread"), F.lit(None).cast("double"))
    if policy.needs_block_statistics:
        block_window = Window.partitionBy(*SERIES_KEY, "block_no")
        block_stats = {
            "_mean": F.avg("value").over(block_window),
            "_spread": F.stddev_samp("value").over(block_window),
        }
    rows = rows.withColumns(block_stats)
    if THIN in policy.methods:
        is_block_end = F.col("row_no") % entry("block") == 0
        rows = rows.filter((entry("method") != THIN) | is_block_end)
    return _replace_values(rows, policy.methods, seed)


def _replace_values(rows: DataFrame, methods: list[str], seed: str | None) -> DataFrame:
    method, value = entry("method"), F.col("value")
    key_columns = [*SERIES_KEY, *time_order(rows)]
    replacements = {
        THRESHOLD: _apply_threshold,
        UNIFORM_NOISE: lambda: value + _uniform_noise(seed, key_columns),
        BLOCK_NOISE: lambda: value + _block_noise(seed, key_columns),
        BINS: lambda: _bin_label()["number"],
        EVEN_BINS: lambda: bins.count_uniform_edges_below(
            value, entry("low"), entry("high"), entry("n_edges")
        ),
    }
    cases = (
        F.when(method == name, replacements[name]())
        for name in methods
        if name in replacements
    )
    rows = rows.withColumn("_new", F.coalesce(*cases, F.lit(None).cast("double")))

    new_value = F.col("_new")
    text = (
        F.when(method == BINS, _bin_label()["text"]).otherwise(new_value.cast("string"))
        if BINS in methods
        else None
    )
    is_unchanged = method.isin(PASS, THIN)
    is_deleted = (method == THRESHOLD) & new_value.isNull()
    should_keep = F.when(value.isNull(), entry("keep_nulls")).otherwise(~is_deleted)
    return with_value(rows.filter(should_keep), new_value, text, unless=is_unchanged)


def _apply_threshold() -> Column:
    """Return the value, its replacement if it is out of range, or null if the policy deletes it.

    A value that already equals the upper replacement is kept, even if it is below the lower limit.
    """
    value = F.col("value")
    lower_replacement, upper_replacement = (
        F.when(entry(side)["action"] == MEAN, F.col("_mean")).otherwise(
            entry(side)["constant"]
        )
        for side in ("below", "above")
    )
    is_low = (value < entry("low")) & ~value.eqNullSafe(entry("above")["constant"])
    return (
        F.when(value > entry("high"), upper_replacement)
        .when(is_low, lower_replacement)
        .otherwise(value)
    )


def _uniform_noise(seed: str, key_columns: list[str]) -> Column:
    return noise.uniform_integer(
        seed, key_columns, entry("low").cast("bigint"), entry("high").cast("bigint")
    )


def _block_noise(seed: str, key_columns: list[str]) -> Column:
    return (
        entry("scale")
        * F.coalesce("_spread", F.lit(0.0))
        * noise.standard_normal(seed, key_columns)
    )


def _bin_label() -> Column:
    return F.get(
        entry("labels"), bins.bin_index(F.col("value"), entry("edges"), entry("clamp"))
    )
