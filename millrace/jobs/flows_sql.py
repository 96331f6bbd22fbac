"""DuckDB reference queries for the output of the example flows over readings."""

from millrace.jobs.readings_sql import SAMPLES_CTE

ANONYMIZED_BLOCKS = f"""
WITH {SAMPLES_CTE},
anonymized AS (
    SELECT device_id, sensor, ts, sensor IN ('pressure', 'vibration') AS limited,
           CASE WHEN limited THEN least(greatest(value, 3), 7) ELSE value END AS masked,
           row_number() OVER (PARTITION BY device_id, sensor ORDER BY row_no) AS place
    FROM samples
    WHERE sensor <> 'operator_badge' AND (NOT limited OR row_no <= n_rows - n_rows % 5 AND value IS NOT NULL)
)
SELECT device_id, sensor, (place - 1) // 5 AS block_no, max(ts) AS ts,
       CASE sensor WHEN 'pressure' THEN last(masked ORDER BY place) ELSE avg(masked) END AS value
FROM anonymized
GROUP BY device_id, sensor, block_no
HAVING count(*) = 5
"""

WINDOW_CHANGES = """
WITH loads AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS load_no
    FROM (SELECT DISTINCT landed_at::DATE AS load_date FROM readings)
),
loaded AS (
    SELECT load_no, device_id, sensor, seq, epoch_us(ts) AS us, CASE WHEN isfinite(value) THEN value END AS value,
           row_number() OVER (PARTITION BY load_no, device_id, sensor ORDER BY ts, seq) AS row_no,
           count(*) OVER (PARTITION BY load_no, device_id, sensor) AS n_rows
    FROM readings JOIN loads ON landed_at::DATE <= load_date
    WHERE ts IS NOT NULL AND sensor <> 'operator_badge'
),
anonymized AS (
    SELECT load_no, device_id, sensor, seq, us, sensor IN ('pressure', 'vibration') AS limited,
           CASE WHEN limited THEN least(greatest(value, 3), 7) ELSE value END AS masked,
           CASE sensor WHEN 'pressure' THEN 10000000 ELSE 5000000 END AS width,
           us - (us - min(us) OVER series) % width AS start, max(us) OVER series AS horizon
    FROM loaded
    WHERE NOT limited OR row_no <= n_rows - n_rows % 5 AND value IS NOT NULL
    WINDOW series AS (PARTITION BY load_no, device_id, sensor)
),
windows AS (
    SELECT load_no, device_id, sensor, start, count(*) AS n,
           CASE sensor WHEN 'vibration' THEN median(masked) WHEN 'pressure' THEN last(masked ORDER BY us, seq)
                       ELSE avg(masked) END AS value
    FROM anonymized
    WHERE start + width < horizon
    GROUP BY load_no, device_id, sensor, start
)
SELECT load_date, device_id, sensor, make_timestamptz(start) AS window_start,
       CASE WHEN earlier.n IS NULL THEN 'inserted' WHEN later.n IS NULL THEN 'deleted' ELSE 'restated' END AS action,
       later.n, later.value
FROM windows AS later
FULL JOIN (SELECT * REPLACE (load_no + 1 AS load_no) FROM windows) AS earlier USING (load_no, device_id, sensor, start)
JOIN loads USING (load_no)
WHERE later.n IS DISTINCT FROM earlier.n
"""

_ALARM_INPUT_CTES = f"""
{SAMPLES_CTE},
arrivals AS (
    SELECT seq, device_id, sensor, ts, value,
           us + 10000000 < max(us) OVER (PARTITION BY device_id) AS is_final,
           coalesce(us + 10000000 < max(us) OVER earlier, false) AS is_late
    FROM samples
    WHERE sensor IN ('pressure', 'vibration') AND value IS NOT NULL
    WINDOW earlier AS (PARTITION BY device_id ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

LATE_ALARM_SAMPLES = f"WITH {_ALARM_INPUT_CTES} SELECT seq FROM arrivals WHERE is_late"


def _alarm_episodes_sql(sample_filter: str) -> str:
    return f"""
    WITH {_ALARM_INPUT_CTES},
    fresh AS (
        SELECT device_id, ts,
               arg_max(value, seq) FILTER (sensor = 'pressure') AS pressure,
               arg_max(value, seq) FILTER (sensor = 'vibration') AS vibration
        FROM arrivals
        WHERE {sample_filter}
        GROUP BY ALL
    ),
    records AS (
        SELECT device_id, ts, lead(ts) OVER timeline AS next_ts,
               last_value(pressure IGNORE NULLS) OVER timeline AS p,
               last_value(vibration IGNORE NULLS) OVER timeline AS v,
               CASE WHEN v > 7 THEN 'alarm' WHEN p < 3 OR p > 7 THEN 'warning' ELSE 'ok' END AS status
        FROM fresh
        WINDOW timeline AS (PARTITION BY device_id ORDER BY ts)
    ),
    runs AS (
        SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts)
                  - row_number() OVER (PARTITION BY device_id, status ORDER BY ts) AS run
        FROM records
    )
    SELECT device_id, min(ts) AS start_ts, last(next_ts ORDER BY ts) AS end_ts, status,
           count(*) AS n_records, max(v) AS peak_vibration
    FROM runs
    WHERE status <> 'ok'
    GROUP BY device_id, status, run"""


LIVE_ALARM_EPISODES = _alarm_episodes_sql("is_final AND NOT is_late")

ALARM_EPISODES = _alarm_episodes_sql("true")

READINGS_AROUND_ALARMS = f"""
WITH asked AS (
    SELECT device_id, start_ts - INTERVAL 60 SECONDS AS since, end_ts,
           coalesce(since > lag(end_ts) OVER (PARTITION BY device_id ORDER BY start_ts), true) AS opens
    FROM ({ALARM_EPISODES})
    WHERE status = 'alarm'
),
incidents AS (
    SELECT device_id, min(since) AS incident_start, last(end_ts ORDER BY since) AS incident_end, count(*) AS n_alarms
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY device_id ORDER BY since) AS incident FROM asked)
    GROUP BY device_id, incident
)
SELECT seq, device_id, incident_start, incident_end, n_alarms, sensor, ts,
       CASE WHEN isfinite(value) THEN value END AS value, value_raw
FROM readings JOIN incidents USING (device_id)
WHERE ts >= incident_start AND (incident_end IS NULL OR ts < incident_end)
"""
