"""DuckDB reference queries for the streaming readings jobs. Results are independent of micro-batch boundaries."""

from millrace.jobs.readings_sql import SAMPLES_CTE

ARRIVAL_BLOCKS = f"""
WITH {SAMPLES_CTE}
SELECT device_id, sensor, (arrival_no - 1) // 5 AS block_no, arg_max(ts, seq) AS ts,
       CASE sensor WHEN 'pressure' THEN last(value ORDER BY seq) ELSE avg(value) END AS value
FROM samples
GROUP BY device_id, sensor, block_no
HAVING count(*) = 5
"""


def arrival_windows_sql(source_table: str, width: int) -> str:
    return f"""
    SELECT seq, device_id, sensor, ts, us, value,
           first_value(us) OVER arrivals AS anchor, us - (us - anchor) % {width} AS start,
           max(us) OVER arrivals AS seen, max(us) OVER (PARTITION BY device_id, sensor) AS newest,
           CASE WHEN us < anchor THEN 'before_origin' WHEN start + {width} < seen THEN 'window_closed' END AS reason
    FROM {source_table}
    WINDOW arrivals AS (PARTITION BY device_id, sensor ORDER BY seq)"""


LATE_SAMPLES = f"""
WITH {SAMPLES_CTE}
SELECT seq, device_id, sensor, ts, reason, (seen - us) / 1e6 AS behind_seconds
FROM ({arrival_windows_sql('samples', 5_000_000)})
WHERE reason IS NOT NULL
"""

THINNED_WINDOWS = f"""
WITH {SAMPLES_CTE},
thinned AS (FROM samples WHERE sensor <> 'operator_badge' AND arrival_no % 5 = 0)
SELECT device_id, sensor, make_timestamptz(start) AS window_start, count(*) AS n, avg(value) AS value
FROM ({arrival_windows_sql('thinned', 60_000_000)})
WHERE reason IS NULL AND start + 60000000 < newest
GROUP BY device_id, sensor, start
"""

LATEST_VALUES = f"""
WITH {SAMPLES_CTE}
SELECT device_id, sensor, ts, seq, value, value_raw, n_rows AS n_seen FROM samples WHERE row_no = n_rows
"""
