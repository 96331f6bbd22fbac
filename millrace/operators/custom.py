"""Apply a stateful user-defined function to each series in order.

A step is a function `step(chunk, state) -> (output, state)`. It receives a series as consecutive Arrow record
batches, so memory use does not grow with series length. The state is initially None and must be plain JSON data.

Steps are sequential, but the state of most depends only on recent input. Long series are therefore split into slices
that run speculatively in parallel, each from a guessed start state. A sequential pass over the slices' end states
then identifies the wrong guesses, and only those slices are rerun.

A step whose state may depend on the entire history, such as on a drifting value, can provide a `StatePropagator`
instead. All slices are then summarized in parallel, a sequential pass over the summaries computes the true start
state of each, and the step runs once.

In both cases the result matches a single sequential run, provided the step is deterministic and has no side
effects. States stay in tables throughout.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.operators.ordering import SLICE, Ordering
from millrace.operators.relational import prepare_lookup, latest_per_key, union_all
from millrace.readings import SERIES_KEY, arrival_order, time_order
from millrace.session import materialize
from millrace.streaming.state import StateStore

SeriesStep = Callable[[pa.RecordBatch, Any], tuple[pa.RecordBatch, Any]]

_SLICE_KEY = [*SERIES_KEY, SLICE]
_SLICE_KEY_SCHEMA = f"device_id string, sensor string, {SLICE} int"
_STATE_TRANSITION_SCHEMA = "struct<start: string, end: string>"
_VALIDATION_SCHEMA = (
    f"{_SLICE_KEY_SCHEMA}, _attempt int, _start string, _first_wrong int, _state string"
)
_STEP_STATES = "step_states"
# After this many attempts, assume the state will not converge and run the rest of the series as a single slice.
_MAX_SPECULATIVE_ATTEMPTS = 4


@dataclass(frozen=True)
class StatePropagator:
    """Functions that advance a step's state across a slice without running the step.

    `survey` reduces a slice's ordered values to a small numeric summary, independent of the state. `cross` computes
    the slice's end state from its start state and that summary.
    """

    survey: Callable[[np.ndarray], np.ndarray]
    cross: Callable[[Any, np.ndarray], Any]


def apply_per_series(
    readings: DataFrame,
    step: SeriesStep,
    schema: StructType | str,
    state: StateStore | None = None,
    propagator: StatePropagator | None = None,
) -> DataFrame:
    """Apply `step` to each series in time order and return its output, which must match `schema`.

    Readings must have a `value`. When streaming, pass the micro-batch's `state`. Samples are then processed in
    arrival order, and each series resumes from its state at the end of the previous batch.
    """
    order = arrival_order(readings) if state else time_order(readings)
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    runner = _SliceRunner(
        step,
        order,
        StructType.fromDDL(
            f"{_SLICE_KEY_SCHEMA}, _ending {_STATE_TRANSITION_SCHEMA}"
        ).add("_row", row_type),
    )
    ordering = Ordering(readings, SERIES_KEY, order)
    saved_states = state and state.load(_STEP_STATES)
    rows = ordering.sliced(readings)
    if saved_states is None:
        initialized = rows.withColumn("_start", F.lit(None).cast("string"))
    else:
        start_states = prepare_lookup(
            saved_states.withColumnRenamed("_state", "_start")
        )
        initialized = rows.join(start_states, list(SERIES_KEY), "left").select(
            *rows.columns, "_start"
        )
    if ordering.is_sliced and propagator:
        propagated = initialized.join(
            prepare_lookup(
                _compute_start_states(
                    ordering.of_cut_series(initialized), order, propagator
                )
            ),
            _SLICE_KEY,
            "left",
        )
        initialized = propagated.select(
            *rows.columns, F.coalesce("_true_start", "_start").alias("_start")
        )

    runs = runner.run(initialized, 0)
    if ordering.is_sliced and not propagator:
        runs, end_states = _rerun_until_converged(runner, rows, materialize(runs))
    elif state:
        runs = materialize(runs)
        end_states = runs.select(
            *_SLICE_KEY, F.col("_ending.end").alias("_state")
        ).dropna()
    if state:
        latest_states = latest_per_key(
            union_all(part for part in (end_states, saved_states) if part is not None),
            SERIES_KEY,
            [SLICE],
        )
        state.save(_STEP_STATES, latest_states.drop(SLICE))
    return runs.where(F.col("_ending").isNull()).select("_row.*")


@dataclass(frozen=True)
class _SliceRunner:
    step: SeriesStep
    order: list[str]
    schema: StructType

    def run(self, rows: DataFrame, attempt: int) -> DataFrame:
        """Run each slice from its `_start` state.

        Emits the step's output as `_row`, followed by one row with the slice's start and end states as `_ending`.
        """
        sorted_rows = rows.repartition(*_SLICE_KEY).sortWithinPartitions(
            *SERIES_KEY, *self.order
        )
        return sorted_rows.mapInArrow(self._over_slices, self.schema).withColumn(
            "_attempt", F.lit(attempt)
        )

    def _over_slices(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        for key, chunks in groupby(_chunks(batches), itemgetter(0)):
            start_json = None
            for _, chunk in chunks:
                if start_json is None:
                    start_json = chunk["_start"][0].as_py() or "null"
                    state = json.loads(start_json)
                output, state = self.step(chunk.drop_columns([SLICE, "_start"]), state)
                if len(output):
                    key_columns = [
                        pa.repeat(chunk[name][0], len(output)) for name in _SLICE_KEY
                    ]
                    null_transitions = pa.nulls(
                        len(output), schema.field("_ending").type
                    )
                    output_rows = output.cast(
                        pa.schema(schema.field("_row").type)
                    ).to_struct_array()
                    yield pa.record_batch(
                        [*key_columns, null_transitions, output_rows], schema
                    )
            transition = start_json, json.dumps(state, sort_keys=True)
            yield pa.RecordBatch.from_struct_array(
                pa.array([(*key, transition, None)], pa.struct(schema))
            )


def _chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches at slice boundaries and yield `(slice_key, chunk)` pairs."""
    for batch in batches:
        key_columns = batch.select(_SLICE_KEY).columns
        key_changed = np.logical_or.reduce(
            [
                np.asarray(pc.not_equal(column[1:], column[:-1]))
                for column in key_columns
            ]
        )
        for start, stop in pairwise(
            sorted({0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)})
        ):
            yield tuple(column[start].as_py() for column in key_columns), batch.slice(
                start, stop - start
            )


def _compute_start_states(
    rows: DataFrame, order: list[str], propagator: StatePropagator
) -> DataFrame:
    """Compute each slice's `_true_start` from its series' `_start`. The per-series pass reads only slice summaries."""
    summary_schema = StructType.fromDDL(
        f"{_SLICE_KEY_SCHEMA}, _start string, survey array<double>"
    )
    start_state_schema = StructType.fromDDL(f"{_SLICE_KEY_SCHEMA}, _true_start string")

    def summarize_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, chunks in groupby(_chunks(batches), itemgetter(0)):
            start_states, values = zip(
                *(
                    (chunk["_start"][0].as_py(), np.array(chunk["value"]))
                    for _, chunk in chunks
                )
            )
            yield _to_record_batch(
                [(*key, start_states[0], propagator.survey(np.concatenate(values)))],
                summary_schema,
            )

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_series = None
        for batch in batches:
            start_states = []
            for key, row in _chunks([batch]):
                if key[:-1] != current_series:
                    current_series = key[:-1]
                    state = json.loads(row["_start"][0].as_py() or "null")
                start_states.append((*key, json.dumps(state)))
                state = propagator.cross(state, row["survey"][0].values.to_numpy())
            yield _to_record_batch(start_states, start_state_schema)

    sorted_rows = (
        rows.repartition(*_SLICE_KEY)
        .sortWithinPartitions(*SERIES_KEY, *order)
        .select(*_SLICE_KEY, "_start", "value")
    )
    summaries = sorted_rows.mapInArrow(summarize_slices, summary_schema)
    return (
        summaries.repartition(*SERIES_KEY)
        .sortWithinPartitions(*_SLICE_KEY)
        .mapInArrow(propagate_states, start_state_schema)
    )


def _to_record_batch(rows: list[tuple], schema: StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(rows, pa.struct(to_arrow_schema(schema)))
    )


def _rerun_until_converged(
    runner: _SliceRunner, rows: DataFrame, runs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rerun slices until each has run from its true start state. Return the valid runs and each slice's end state."""
    for attempt in count(1):
        validation = materialize(_validate_slice_runs(runs))
        if validation.where("_first_wrong IS NOT NULL").isEmpty():
            break
        if attempt < _MAX_SPECULATIVE_ATTEMPTS:
            start_states = prepare_lookup(
                validation.select(*_SLICE_KEY, "_start").dropna()
            )
            runs = runs.union(
                materialize(
                    runner.run(
                        rows.join(start_states, _SLICE_KEY).select(
                            *rows.columns, "_start"
                        ),
                        attempt,
                    )
                )
            )
            continue
        remaining_rows = rows.join(
            prepare_lookup(validation.where("_first_wrong IS NOT NULL")), _SLICE_KEY
        )
        remaining_rows = remaining_rows.withColumn(SLICE, F.col("_first_wrong")).select(
            *rows.columns, "_start"
        )
        fallback_runs = materialize(runner.run(remaining_rows, attempt))
        fallback_states = fallback_runs.select(
            *_SLICE_KEY, "_attempt", F.col("_ending.end").alias("_state")
        ).dropna()
        runs = runs.union(fallback_runs)
        validation = union_all(
            [validation.where("_first_wrong IS NULL"), fallback_states]
        )
        break
    valid_attempts = prepare_lookup(validation.select(*_SLICE_KEY, "_attempt"))
    return runs.join(
        valid_attempts, [*_SLICE_KEY, "_attempt"], "left_semi"
    ), validation.select(*_SLICE_KEY, "_state")


def _validate_slice_runs(runs: DataFrame) -> DataFrame:
    """Check each slice's runs against the previous slice's end state. Return the `_attempt` that started from that
    state, or else the `_start` to rerun from. `_state` is the end state, which is speculative from `_first_wrong` on.
    """
    schema = StructType.fromDDL(_VALIDATION_SCHEMA)

    def validate_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_series = None
        for batch in batches:
            results = []
            for device, sensor, slice_no, attempts in zip(*batch.to_pydict().values()):
                first_run, latest_run = attempts[0], attempts[-1]
                if current_series != (device, sensor):
                    current_series, state, first_invalid = (
                        (device, sensor),
                        first_run["start"],
                        None,
                    )
                matching_run = next(
                    (run for run in attempts if run["start"] == state), None
                )
                if matching_run:
                    attempt, start, state = (
                        matching_run["_attempt"],
                        None,
                        matching_run["end"],
                    )
                else:
                    attempt, start, state = None, state, latest_run["end"]
                    first_invalid = slice_no if first_invalid is None else first_invalid
                results.append(
                    (device, sensor, slice_no, attempt, start, first_invalid, state)
                )
            yield _to_record_batch(results, schema)

    attempts = F.sort_array(F.collect_list(F.struct("_attempt", "_ending.*"))).alias(
        "attempts"
    )
    slices = (
        runs.where(F.col("_ending").isNotNull())
        .repartition(*SERIES_KEY)
        .groupBy(*_SLICE_KEY)
        .agg(attempts)
    )
    return slices.sortWithinPartitions(*_SLICE_KEY).mapInArrow(validate_slices, schema)
