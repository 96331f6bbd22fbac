"""Common table expressions shared by the jobs' reference queries.

The `*_sql` modules define each job's expected output in DuckDB SQL, written for clarity rather than
scale. Tests compare the jobs' results against them.
"""

SAMPLES_CTE = """
samples AS (
    SELECT seq, device_id, sensor, ts, CASE WHEN isfinite(value) THEN value END AS value, value_raw, metadata,
           epoch_us(ts) AS us,
           min(epoch_us(ts)) OVER series AS origin,
           max(epoch_us(ts)) OVER series AS horizon,
           row_number() OVER (PARTITION BY device_id, sensor ORDER BY ts, seq) AS row_no,
           row_number() OVER (PARTITION BY device_id, sensor ORDER BY seq) AS arrival_no,
           count(*) OVER series AS n_rows
    FROM readings
    WHERE ts IS NOT NULL
    WINDOW series AS (PARTITION BY device_id, sensor)
)"""

DEDUPED_READINGS_CTE = """
winners AS (
    SELECT device_id, sensor, ts, arg_max(value, seq) AS value
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)"""
