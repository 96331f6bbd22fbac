"""DuckDB reference queries for the downsampling jobs."""

from millrace.jobs.readings_sql import SAMPLES_CTE

TIME_WINDOWS = f"""
WITH {SAMPLES_CTE},
placed AS (
    SELECT *, CASE sensor WHEN 'pressure' THEN 10000000 ELSE 5000000 END AS width, us - (us - origin) % width AS start
    FROM samples
)
SELECT device_id, sensor, make_timestamptz(start) AS window_start, count(*) AS n,
       CASE sensor WHEN 'vibration' THEN median(value) WHEN 'pressure' THEN arg_max(value, row_no)
            ELSE avg(value) END AS value,
       first(metadata ORDER BY row_no) AS metadata
FROM placed
WHERE start + width < horizon
GROUP BY device_id, sensor, start
"""

WINDOWS_BY_POLICY = f"""
WITH {SAMPLES_CTE},
entries AS (FROM sensor_policies WHERE component = 'time_aggregator'),
governed AS (
    SELECT s.*, e.method_name,
           CASE WHEN regexp_full_match(e.window_size, '[0-9]{{1,9}}s?')
                THEN rtrim(e.window_size, 's')::BIGINT * 1000000 END AS width
    FROM samples s
    JOIN entries e ON e.sensor = CASE WHEN s.sensor IN (SELECT sensor FROM entries) THEN s.sensor ELSE 'default' END
),
placed AS (
    SELECT *, (us - origin) // width AS window_no
    FROM governed
    WHERE width > 0 AND method_name IN ('mean', 'median', 'first', 'last', 'sum', 'min', 'max')
)
SELECT device_id, sensor, seq, ts, value FROM governed WHERE coalesce(method_name, '') IN ('', 'None')
UNION ALL
SELECT device_id, sensor, window_no, make_timestamptz(origin + window_no * width),
       CASE method_name
           WHEN 'mean' THEN avg(value) WHEN 'median' THEN median(value)
           WHEN 'first' THEN arg_min(value, row_no) WHEN 'last' THEN arg_max(value, row_no)
           WHEN 'sum' THEN coalesce(sum(value), 0) WHEN 'min' THEN min(value) ELSE max(value) END
FROM placed
WHERE origin + (window_no + 1) * width < horizon
GROUP BY device_id, sensor, window_no, origin, width, method_name
"""

QUARTER_HOURS = f"""
WITH {SAMPLES_CTE},
placed AS (SELECT device_id, sensor, seq, value, time_bucket(INTERVAL 15 MINUTE, ts) AS window_start FROM samples),
grid AS (
    SELECT device_id, sensor,
           unnest(generate_series(min(window_start), max(window_start), INTERVAL 15 MINUTE)) AS window_start
    FROM placed
    GROUP BY device_id, sensor
)
SELECT device_id, sensor, window_start, count(seq) AS n,
       CASE sensor WHEN 'vibration' THEN max(value) WHEN 'running' THEN coalesce(sum(value), 0)
            ELSE avg(value) END AS value
FROM grid LEFT JOIN placed USING (device_id, sensor, window_start)
GROUP BY device_id, sensor, window_start
"""

WINDOW_STATISTICS = f"""
WITH {SAMPLES_CTE},
placed AS (SELECT *, us - (us - origin) % 10000000 AS start FROM samples),
centred AS (SELECT *, value - avg(value) OVER (PARTITION BY device_id, sensor, start) AS d FROM placed)
SELECT device_id, sensor, make_timestamptz(start) AS window_start,
       count(*) AS n_rows, count(value) AS n, count(DISTINCT value) AS n_unique,
       avg(value) AS v_mean, median(value) AS v_median, min(value) AS v_min, max(value) AS v_max,
       arg_min(value, row_no) AS v_first, arg_max(value, row_no) AS v_last,
       coalesce(sum(value), 0) AS v_sum,
       CASE WHEN bool_or(value = 0) THEN 0 ELSE coalesce(product(value), 1) END AS v_product,
       stddev_samp(value) AS v_std, var_samp(value) AS v_var, v_std / sqrt(n) AS v_sem,
       CASE WHEN n < 3 THEN NULL WHEN v_min = v_max THEN 0
            ELSE avg(d ** 3) / avg(d ** 2) ** 1.5 * sqrt(n * (n - 1)) / (n - 2) END AS v_skew,
       coalesce(bool_or(value <> 0), false) AS any_nonzero, coalesce(bool_and(value <> 0), true) AS all_nonzero
FROM centred
GROUP BY device_id, sensor, start
"""

GAPLESS_WINDOWS = f"""
WITH {SAMPLES_CTE},
grid AS (
    SELECT device_id, sensor, unnest(range(origin, horizon - 60000000, 60000000)) AS start
    FROM (SELECT DISTINCT device_id, sensor, origin, horizon FROM samples)
),
placed AS (SELECT device_id, sensor, value, us - (us - origin) % 60000000 AS start FROM samples)
SELECT device_id, sensor, make_timestamptz(start) AS window_start,
       count(value) AS n, coalesce(sum(value), 0) AS v_sum, avg(value) AS v_mean
FROM grid LEFT JOIN placed USING (device_id, sensor, start)
GROUP BY device_id, sensor, start
"""

COUNT_BLOCKS = f"""
WITH {SAMPLES_CTE}
SELECT device_id, sensor, (row_no - 1) // 5 AS block_no, max(ts) AS ts,
       CASE sensor WHEN 'pressure' THEN last(value ORDER BY row_no) WHEN 'vibration' THEN median(value)
            ELSE avg(value) END AS value
FROM samples
GROUP BY device_id, sensor, block_no
HAVING count(*) = 5
"""

BLOCKS_BY_POLICY = f"""
WITH {SAMPLES_CTE},
entries AS (FROM sensor_policies WHERE component = 'count_aggregator'),
governed AS (
    SELECT s.*, e.method_name,
           CASE WHEN regexp_full_match(e.window_size, '[0-9]{{1,9}}') THEN e.window_size::BIGINT END AS size
    FROM samples s
    JOIN entries e ON e.sensor = CASE WHEN s.sensor IN (SELECT sensor FROM entries) THEN s.sensor ELSE 'default' END
)
SELECT device_id, sensor, seq, ts, 1 AS n, value FROM governed WHERE coalesce(method_name, '') IN ('', 'None')
UNION ALL
SELECT device_id, sensor, (row_no - 1) // size AS block_no, max(ts), count(*),
       CASE method_name
           WHEN 'mean' THEN avg(value) WHEN 'median' THEN median(value)
           WHEN 'first' THEN first(value ORDER BY row_no) WHEN 'last' THEN last(value ORDER BY row_no)
           WHEN 'sum' THEN coalesce(sum(value), 0) WHEN 'min' THEN min(value) ELSE max(value) END
FROM governed
WHERE size > 0 AND method_name IN ('mean', 'median', 'first', 'last', 'sum', 'min', 'max')
GROUP BY device_id, sensor, block_no, size, method_name
HAVING count(*) = size
"""

BLOCK_FEATURES = f"""
WITH {SAMPLES_CTE},
centred AS (
    SELECT *, value - avg(value) OVER (PARTITION BY device_id, sensor, (row_no - 1) // 10) AS d FROM samples
)
SELECT device_id, sensor, (row_no - 1) // 10 AS block_no, max(ts) AS ts, count(value) AS n,
       avg(value) AS v_mean, stddev_samp(value) AS v_std, var_samp(value) AS v_var,
       CASE WHEN n < 4 THEN NULL WHEN min(value) = max(value) THEN 0
            ELSE ((n + 1) * (avg(d ** 4) / avg(d ** 2) ** 2 - 3) + 6) * (n - 1) / ((n - 2) * (n - 3))
       END AS v_kurtosis
FROM centred
GROUP BY device_id, sensor, block_no
HAVING count(*) = 10
"""

RESOLVED_POLICY_ENTRIES = """
SELECT s.device_id, s.sensor, p.component, p.sensor = 'default' AS is_default,
       p.method_name, p.window_size, p.settings, s.n_samples
FROM (SELECT device_id, sensor, count(*) AS n_samples FROM readings GROUP BY ALL) s
JOIN sensor_policies p ON p.sensor IN (s.sensor, 'default')
QUALIFY row_number() OVER (PARTITION BY s.device_id, s.sensor, p.component ORDER BY is_default) = 1
"""

ROLLUP_TIERS = f"""
WITH {SAMPLES_CTE},
tiered AS (SELECT *, unnest(['minute', 'hour', 'day']) AS tier FROM samples WHERE value IS NOT NULL)
SELECT tier, device_id, sensor, date_trunc(tier, ts) AS window_start, count(*) AS n, avg(value) AS v_mean,
       min(value) AS v_min, max(value) AS v_max, arg_min(value, row_no) AS v_first, arg_max(value, row_no) AS v_last
FROM tiered
GROUP BY ALL
"""
