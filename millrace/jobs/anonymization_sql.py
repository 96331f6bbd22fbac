"""DuckDB reference queries for the anonymisation jobs that do not add noise."""

from millrace.jobs.readings_sql import SAMPLES_CTE

_IN_FULL_BLOCK = "row_no <= n_rows - n_rows % 5"
_BIN_LABEL_EXPR = "CASE WHEN value <= 10 THEN 1 WHEN value <= 20 THEN 2 WHEN value <= 30 THEN 3 WHEN value <= 40 THEN 4 ELSE 5 END"

THRESHOLDED_VALUES = f"""
WITH {SAMPLES_CTE},
masked AS (
    SELECT seq, device_id, sensor, ts,
           CASE WHEN sensor IN ('pressure', 'vibration') THEN least(greatest(value, 3), 7)
                WHEN value < 100 THEN 120 WHEN value > 200 THEN 180 ELSE value END AS value
    FROM samples
    WHERE {_IN_FULL_BLOCK} AND value IS NOT NULL
)
SELECT *, value::VARCHAR AS value_raw FROM masked
"""

DELETED_OR_AVERAGED_VALUES = f"""
WITH {SAMPLES_CTE},
blocks AS (
    SELECT *, avg(value) OVER (PARTITION BY device_id, sensor, (row_no - 1) // 5) AS mean
    FROM samples
    WHERE {_IN_FULL_BLOCK}
),
masked AS (
    SELECT seq, device_id, sensor, ts, CASE WHEN value > 7 THEN mean ELSE value END AS value
    FROM blocks
    WHERE value >= 3
)
SELECT *, value::VARCHAR AS value_raw FROM masked
"""

EVERY_FIFTH_SAMPLE = f"""
WITH {SAMPLES_CTE}
SELECT seq, device_id, sensor, ts, value, value_raw FROM samples WHERE row_no % 5 = 0
"""

BIN_LABELS = f"""
SELECT seq, device_id, sensor, ts, {_BIN_LABEL_EXPR} AS label_clamped,
       CASE WHEN value > 0 AND value <= 50 THEN label_clamped END AS label_strict
FROM readings
WHERE ts IS NOT NULL AND isfinite(value)
"""

UNIFORM_BIN_INDEXES = """
SELECT seq, device_id, sensor, ts,
       CASE WHEN isfinite(value)
            THEN len([i FOR i IN range(50) IF -30 + i * 160 / 49 < value])::INTEGER END AS bin_index
FROM readings
WHERE ts IS NOT NULL
"""

RELEASED_BY_TIME_WINDOW = f"""
WITH {SAMPLES_CTE},
masked AS (
    SELECT *, us - (us - origin) % 5000000 AS start, sensor IN ('door', 'voltage_1') AS unchanged,
           CASE WHEN unchanged THEN value WHEN sensor = 'spindle.temp' THEN {_BIN_LABEL_EXPR}
                ELSE least(greatest(value, 3), 7) END AS masked
    FROM samples
    WHERE CASE sensor WHEN 'operator_badge' THEN false WHEN 'door' THEN true WHEN 'voltage_1' THEN row_no % 5 = 0
               ELSE value IS NOT NULL END
)
SELECT seq, device_id, sensor, ts, make_timestamptz(start) AS window_start, masked AS value,
       CASE WHEN unchanged THEN value_raw WHEN sensor = 'spindle.temp' THEN masked::INTEGER::VARCHAR
            ELSE masked::VARCHAR END AS value_raw
FROM masked
WHERE start + 5000000 < horizon
"""

DISTORTION_BY_METHOD = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id, sensor ORDER BY ts, seq) AS row_no
    FROM readings
    WHERE ts IS NOT NULL AND isfinite(value)
),
estimates AS (
    SELECT sensor, value, 'threshold' AS method_name, least(greatest(value, 3), 7) AS estimate FROM numbered
    UNION ALL
    SELECT sensor, value, 'bin', {_BIN_LABEL_EXPR} * 10 - 5 FROM numbered
    UNION ALL
    SELECT sensor, value, 'thin', last_value(CASE WHEN row_no % 5 = 0 THEN value END IGNORE NULLS)
                                  OVER (PARTITION BY device_id, sensor ORDER BY row_no)
    FROM numbered
)
SELECT sensor, method_name, count(estimate) AS n, count(*) FILTER (estimate <> value) AS n_changed,
       avg(abs(estimate - value)) AS mean_error, max(abs(estimate - value)) AS max_error
FROM estimates
GROUP BY ALL
"""
