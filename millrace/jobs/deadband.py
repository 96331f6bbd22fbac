"""A deadband filter, as an example of a custom step that uses only the library's public API."""

from collections import deque
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from millrace import config
from millrace.config import Settings
from millrace.operators.custom import StatePropagator, apply_per_series
from millrace.plans.flow import Flow
from millrace.plans.steps import Step
from millrace.readings import SERIES_KEY, bare, filter_numeric
from millrace.sinks.workspace import Workspace
from millrace.sources import landed
from millrace.streaming.components import run_available_now
from millrace.streaming.state import StateStore


def keep_notable_changes(
    chunk: pa.RecordBatch, state: list | None, band: float
) -> tuple[pa.RecordBatch, list]:
    """Return the samples that differ from the last kept value by more than `band`, and the updated state."""
    last_kept, n_skipped = state or (None, 0)
    kept_indices, skip_counts = [], []
    values = chunk["value"].to_numpy()
    if state and (np.abs(values - last_kept) <= band).all():
        values, n_skipped = values[:0], n_skipped + len(values)
    for index, value in enumerate(values.tolist()):
        if last_kept is None or abs(value - last_kept) > band:
            kept_indices.append(index)
            skip_counts.append(n_skipped)
            last_kept, n_skipped = value, 0
        else:
            n_skipped += 1
    output = chunk.take(pa.array(kept_indices, pa.int64())).append_column(
        "skipped", pa.array(skip_counts, pa.int64())
    )
    return output, [last_kept, n_skipped]


def survey_slice(values: np.ndarray, band: float) -> np.ndarray:
    """Summarise a slice as its length, plus the value and final state of each candidate for the first kept sample.

    For any incoming state, the first sample outside the deadband is a new running minimum or maximum, and occurs no
    later than the point where the value range exceeds `2 * band`. Each kept sample points to the next sample outside
    its deadband. Samples with no successor yet are within `band` of each other, so in a deque sorted by value they
    are only ever removed from the ends. This lets a single pass trace the paths from all candidates.
    """
    running_min = np.minimum.accumulate(values)
    running_max = np.maximum.accumulate(values)
    within_two_bands = (running_max - running_min <= 2 * band) | np.isclose(
        running_max - running_min, 2 * band
    )
    is_extreme = (values[1:] < running_min[:-1]) | (values[1:] > running_max[:-1])
    candidates = [0, *(np.flatnonzero(is_extreme & within_two_bands[:-1]) + 1).tolist()]
    value_list = values.tolist()
    candidate_set = set(candidates)
    successors = {}
    pending = deque()
    for index, value in enumerate(value_list):
        n_pending = len(pending)
        while pending and abs(value - value_list[pending[0]]) > band:
            successors[pending.popleft()] = index
        while pending and abs(value - value_list[pending[-1]]) > band:
            successors[pending.pop()] = index
        if len(pending) < n_pending or index in candidate_set:
            pending.insert(
                len(pending) if pending and value > value_list[pending[0]] else 0, index
            )
    for index in sorted(successors, reverse=True):
        successors[index] = successors.get(successors[index], successors[index])
    last_kept_indices = np.array([successors.get(index, index) for index in candidates])
    return np.concatenate(
        [
            [len(values)],
            values[candidates],
            values[last_kept_indices],
            len(values) - 1 - last_kept_indices,
        ]
    )


def cross_slice(state: list | None, survey: np.ndarray, band: float) -> list:
    """Return the state after a slice, given the incoming state and the slice's summary from `survey_slice`."""
    candidate_values, last_kept_values, skip_counts = survey[1:].reshape(3, -1)
    outside_band = (
        np.flatnonzero(np.abs(candidate_values - state[0]) > band) if state else [0]
    )
    if not len(outside_band):
        return [state[0], state[1] + int(survey[0])]
    return [float(last_kept_values[outside_band[0]]), int(skip_counts[outside_band[0]])]


def deadband(
    readings: DataFrame, band: float, state: StateStore | None = None
) -> DataFrame:
    """Apply a deadband filter to each series. `skipped` counts the samples dropped since the previous kept one."""
    schema = StructType([*readings.schema, StructField("skipped", LongType())])
    propagator = StatePropagator(
        partial(survey_slice, band=band), partial(cross_slice, band=band)
    )
    return apply_per_series(
        filter_numeric(readings),
        partial(keep_notable_changes, band=band),
        schema,
        state,
        propagator,
    )


def deadband_step(settings: Settings) -> Step:
    """Build a deadband flow step. To register it, pass `custom_steps={"deadband": deadband_step}` to `Flow.from_config`."""
    band = config.validate_number(*config.require_keys(settings, "band"), "band")
    return lambda readings, out: deadband(bare(readings), band, out.state)


def custom_step_deadband(
    spark: SparkSession, data_dir: str, band: float = 1.0
) -> DataFrame:
    """Run the deadband filter as a batch job, keeping only changes larger than `band`."""
    return deadband(
        landed.readings(spark, data_dir).select("seq", *SERIES_KEY, "ts", "value"), band
    )


def stream_deadband(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, band: float = 1.0
) -> DataFrame:
    """Run the deadband filter in a streaming flow, in arrival order, persisting per-series state across restarts."""
    steps = [
        {"name": "deadband", "config": {"band": band}},
        {"name": "store", "config": {"table": "notable"}},
    ]
    flow = Flow.from_config(
        {"name": "deadband", "input": "readings", "steps": steps},
        {"deadband": deadband_step},
    )
    workspace = Workspace(spark, out_dir)
    run_available_now(workspace, flow.component(workspace, data_dir))
    return (
        workspace.table("notable")
        .read()
        .select("seq", *SERIES_KEY, "ts", "value", "skipped")
    )
