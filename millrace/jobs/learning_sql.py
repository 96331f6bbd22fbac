"""DuckDB reference query for the vibration baseline job."""

from millrace.jobs.readings_sql import DEDUPED_READINGS_CTE

VIBRATION_BASELINES = f"""
WITH {DEDUPED_READINGS_CTE},
pairs AS (
    SELECT v.device_id, c.value AS x, v.value AS y
    FROM (FROM winners WHERE sensor = 'vibration') v
    ASOF JOIN (FROM winners WHERE sensor = 'current_1') c ON v.device_id = c.device_id AND v.ts >= c.ts
),
lines AS (
    SELECT device_id, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM pairs
    GROUP BY ALL
    HAVING n >= 20 AND min(x) < max(x)
),
residuals AS (SELECT *, abs(y - intercept - slope * x) AS residual FROM pairs JOIN lines USING (device_id)),
errors AS (SELECT device_id, sqrt(avg(residual * residual)) AS rmse FROM residuals GROUP BY ALL)
SELECT device_id, n, slope, intercept, rmse, count(*) FILTER (residual > greatest(4 * rmse, 0.000001)) AS n_anomalies
FROM residuals JOIN errors USING (device_id)
GROUP BY ALL
"""
