"""DuckDB reference queries for the history jobs."""

from millrace.jobs.readings_sql import SAMPLES_CTE, DEDUPED_READINGS_CTE

SCANNED_RANGE = """
SELECT seq, device_id, sensor, ts, value, value_raw
FROM readings
WHERE sensor IN ('voltage_1', 'current_1') AND ts >= '2024-03-04 12:00:00+00' AND ts < '2024-03-05 12:00:00+00'
"""

HOURLY_ROLLUP = f"""
WITH {DEDUPED_READINGS_CTE}
SELECT device_id, sensor, date_trunc('hour', ts) AS hour_start, count(*) AS n, avg(value) AS v_mean,
       min(value) AS v_min, max(value) AS v_max, arg_max(value, ts) AS v_last
FROM winners
GROUP BY ALL
"""

SAMPLE_DELTAS = f"""
WITH {SAMPLES_CTE},
filled AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY device_id, sensor ORDER BY row_no) AS filled_value
    FROM samples
)
SELECT seq, device_id, sensor, ts, filled_value, (us - lag(us) OVER ordered) / 1e6 AS dt_seconds,
       filled_value - lag(filled_value) OVER ordered AS delta, delta / nullif(dt_seconds, 0) AS rate
FROM filled
WINDOW ordered AS (PARTITION BY device_id, sensor ORDER BY row_no)
"""

SERIES_HEALTH = """
WITH marked AS (
    SELECT *,
           max(ts) OVER (PARTITION BY device_id, sensor ORDER BY seq) > ts AS out_of_order,
           count(DISTINCT CASE WHEN isfinite(value) THEN value END)
               OVER (PARTITION BY device_id, sensor, ts) AS versions
    FROM readings
)
SELECT device_id, sensor, count(*) AS n_rows, count(*) - count(ts) AS n_no_time,
       count(*) - count(*) FILTER (isfinite(value)) AS n_no_value, count(ts) - count(DISTINCT ts) AS n_surplus,
       count(DISTINCT ts) FILTER (versions > 1) AS n_conflicts, count(*) FILTER (out_of_order) AS n_out_of_order,
       max(epoch_us(landed_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM marked
GROUP BY ALL
"""

OUTAGES = """
WITH steps AS (
    SELECT device_id, sensor, lag(ts) OVER (PARTITION BY device_id, sensor ORDER BY ts) AS gap_start, ts AS gap_end,
           epoch_us(gap_end) - epoch_us(gap_start) AS step
    FROM (SELECT DISTINCT device_id, sensor, ts FROM readings WHERE ts IS NOT NULL)
),
usual AS (
    SELECT device_id, sensor, list(step ORDER BY step)[(count(*) + 1) // 2] AS usual_step
    FROM steps
    WHERE step IS NOT NULL
    GROUP BY ALL
)
SELECT device_id, sensor, gap_start, gap_end, step / 1e6 AS gap_seconds, usual_step / 1e6 AS usual_seconds
FROM steps JOIN usual USING (device_id, sensor)
WHERE step > 10 * usual_step
"""

STATE_RUNS = """
WITH states AS (
    SELECT device_id, ts, seq,
           translate(trim(value_raw, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS state
    FROM readings
    WHERE sensor = 'door' AND ts IS NOT NULL AND state <> ''
),
changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY device_id ORDER BY ts, seq) AS changed FROM states
),
runs AS (
    SELECT device_id, run_no, state, min(ts) AS start_ts, count(*) AS n
    FROM (SELECT *, count(*) FILTER (changed) OVER (PARTITION BY device_id ORDER BY ts, seq) AS run_no FROM changes)
    GROUP BY ALL
)
SELECT device_id, run_no, state, start_ts, lead(start_ts) OVER (PARTITION BY device_id ORDER BY run_no) AS end_ts,
       (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS seconds, n
FROM runs
"""
