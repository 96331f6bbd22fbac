"""Stream downsampling that stores late samples in a separate table and backfills their windows afterwards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.times import utc_date
from millrace.operators import windows
from millrace.operators.downsample import TimePolicy, summarize_windows
from millrace.operators.relational import prepare_lookup, union_all
from millrace.readings import SERIES_KEY
from millrace.session import materialize, run_concurrently
from millrace.sinks.history import DATE_COLUMN, prune_to_changed_dates
from millrace.sinks.tables import KeyedTable, Load
from millrace.sinks.workspace import Output, Workspace
from millrace.streaming import time_windows
from millrace.streaming.components import Component

TIMELY, LATE = "timely_samples", "late_samples"
# Latest timestamp per series. Each streaming load writes this table last, so only complete loads are backfilled.
_HORIZONS_TABLE = "horizons"
# Open windows that have late samples. A backfill writes this table last, keyed by the latest load it processed.
_PENDING_WINDOWS_TABLE = "waiting_windows"
_WINDOW_KEY = [*SERIES_KEY, "window_no"]
_WINDOW_POSITION_COLUMNS = [*_WINDOW_KEY, "origin", "width", DATE_COLUMN]


def window_store(workspace: Workspace) -> KeyedTable:
    """Return the table of closed windows.

    `n` counts all samples and `n_late` the late ones. `previous_value` is the aggregate excluding late samples.
    """
    return workspace.keyed_table("windows", key=_WINDOW_KEY, partition_by=[DATE_COLUMN])


def diverting_aggregator(readings: DataFrame, policy: TimePolicy) -> Component:
    """Build a component that writes closed windows, on-time samples and late samples to separate tables.

    All three tables are partitioned by the window's start date.
    """

    def process_batch(batch: DataFrame, out: Output) -> None:
        open_samples = out.state.load(time_windows.OPEN_SAMPLES_STATE)
        windowed_df = time_windows.assign_windows_by_policy(
            batch.select(*SERIES_KEY, "ts", "seq", "value"), open_samples, policy
        )
        samples = windowed_df.withColumn(
            DATE_COLUMN, utc_date(windows.window_start())
        ).filter("is_new")
        samples, is_on_time = (
            samples.select(*_WINDOW_POSITION_COLUMNS, "ts", "seq", "value", "reason"),
            F.col("reason").isNull(),
        )
        closed_windows = summarize_windows(
            policy.attach(windowed_df.filter(is_on_time & windows.is_closed())), policy
        )
        closed_windows = closed_windows.withColumns(
            {"n_timely": F.col("n"), "previous_value": F.col("value")}
        )
        run_concurrently(
            batch.sparkSession,
            lambda: out.state.save(
                time_windows.OPEN_SAMPLES_STATE,
                time_windows.get_open_samples(windowed_df),
            ),
            lambda: out.store(TIMELY, samples.filter(is_on_time), [DATE_COLUMN]),
            lambda: out.store(LATE, samples.filter(~is_on_time), [DATE_COLUMN]),
            lambda: window_store(out.workspace).write(
                _to_storage_schema(closed_windows), out.load
            ),
        )
        out.store(
            _HORIZONS_TABLE, windowed_df.select(*SERIES_KEY, "horizon").distinct()
        )

    return Component("diverting-aggregator", readings, process_batch)


def backfill(workspace: Workspace, policy: TimePolicy) -> None:
    """Recompute and upsert the windows that have received late samples since the last backfill.

    Only those windows' date partitions are read. The window grid extends backwards for samples before its origin.
    `policy` must match the one used by the stream.
    """
    horizons_table = workspace.table(_HORIZONS_TABLE)
    pending_table = workspace.table(_PENDING_WINDOWS_TABLE)
    windows_table = window_store(workspace)
    loads = horizons_table.loads()
    processed_keys = [load.key for load in pending_table.loads()]
    new_loads = (
        loads[[load.key for load in loads].index(*processed_keys) + 1 :]
        if processed_keys
        else loads
    )
    if not new_loads:
        return
    affected_windows = [
        workspace.table(LATE).read(new_loads),
        *([pending_table.read()] if processed_keys else []),
    ]
    affected_windows = union_all(
        df.select(*_WINDOW_POSITION_COLUMNS) for df in affected_windows
    ).distinct()
    affected_windows = materialize(
        affected_windows.join(
            prepare_lookup(horizons_table.read_load(loads[-1])), list(SERIES_KEY)
        )
    )
    closed_windows = prepare_lookup(
        affected_windows.filter(windows.is_closed()).select(
            *_WINDOW_KEY, DATE_COLUMN, "horizon"
        )
    )

    samples = prune_to_changed_dates(
        union_all(workspace.table(name).read(loads) for name in (TIMELY, LATE)),
        closed_windows,
    )
    recomputed_df = summarize_windows(
        policy.attach(
            materialize(samples.join(closed_windows, [*_WINDOW_KEY, DATE_COLUMN]))
        ),
        policy,
    )
    original_df = (
        prune_to_changed_dates(windows_table.versions(), closed_windows)
        .filter("n_late = 0")
        .join(closed_windows, _WINDOW_KEY, "left_semi")
    )
    original_df = original_df.select(
        *_WINDOW_KEY, F.col("n").alias("n_timely"), "previous_value"
    )
    windows_table.write(
        _to_storage_schema(recomputed_df.join(original_df, _WINDOW_KEY, "left")),
        Load("backfill", loads[-1].key),
    )
    pending_table.write(
        affected_windows.filter(~windows.is_closed()),
        Load("backfill", loads[-1].key, complete=True),
    )


def _to_storage_schema(summary_df: DataFrame) -> DataFrame:
    n_late = F.col("n") - F.zeroifnull("n_timely")
    action = (
        F.when(n_late == 0, "kept")
        .when(n_late == F.col("n"), "inserted")
        .otherwise("restated")
    )
    return summary_df.select(
        *_WINDOW_KEY,
        F.col("ts").alias("window_start"),
        "n",
        n_late.alias("n_late"),
        "value",
        "previous_value",
        action.alias("action"),
        utc_date("ts").alias(DATE_COLUMN),
    )
