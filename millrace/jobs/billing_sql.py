"""DuckDB reference queries for the metering and billing jobs."""

from millrace.jobs.readings_sql import SAMPLES_CTE, DEDUPED_READINGS_CTE
from millrace.jobs.streams_sql import arrival_windows_sql

_METERED_SENSOR_FILTER = (
    "sensor IN ('voltage_1', 'current_1', 'voltage_2', 'current_2')"
)


def _aligned_rows_sql(source_table: str) -> str:
    """Build SQL that pivots and forward-fills the metered sensors, keeping each device's first and complete rows."""
    return f"""
    WITH wide AS (
        SELECT device_id, ts, count(*)::INTEGER AS n_fresh,
               max(value) FILTER (sensor = 'voltage_1') AS v1, max(value) FILTER (sensor = 'current_1') AS c1,
               max(value) FILTER (sensor = 'voltage_2') AS v2, max(value) FILTER (sensor = 'current_2') AS c2
        FROM {source_table}
        WHERE {_METERED_SENSOR_FILTER}
        GROUP BY ALL
    )
    SELECT device_id, ts,
           last_value(v1 IGNORE NULLS) OVER device AS voltage_1, last_value(c1 IGNORE NULLS) OVER device AS current_1,
           last_value(v2 IGNORE NULLS) OVER device AS voltage_2, last_value(c2 IGNORE NULLS) OVER device AS current_2,
           n_fresh
    FROM wide
    WINDOW device AS (PARTITION BY device_id ORDER BY ts)
    QUALIFY row_number() OVER device = 1 OR voltage_1 + current_1 + voltage_2 + current_2 IS NOT NULL"""


def _usage_increments_sql(
    source_table: str = "winners",
    is_unit: str = "voltage_1 < lag(voltage_1) OVER device",
) -> str:
    """Build SQL for the elapsed time, energy and units added by each aligned row after a device's first."""
    return f"""
    SELECT *, (epoch_us(ts) - epoch_us(lag(ts) OVER device)) / 1e6 AS dt,
           (voltage_1 * current_1 + voltage_2 * current_2) * dt / 3600000 AS kwh,
           coalesce({is_unit}, false)::INTEGER AS unit
    FROM ({_aligned_rows_sql(source_table)})
    WINDOW device AS (PARTITION BY device_id ORDER BY ts)
    QUALIFY dt IS NOT NULL"""


def _latest(sensor: str) -> str:
    return f"max(epoch_us(ts)) FILTER (sensor = '{sensor}')"


def _bills_sql(
    increments_sql: str,
    width: int,
    fixed_rate: float,
    min_quantity: int,
    readings_cte: str = DEDUPED_READINGS_CTE,
    watermark_sensors: str = "voltage_1",
) -> str:
    return f"""
    WITH {readings_cte},
    clocks AS (
        SELECT device_id, min(epoch_us(ts)) FILTER (sensor = 'voltage_1') AS origin,
               least({", ".join(map(_latest, watermark_sensors.split()))}) AS horizon
        FROM winners
        WHERE {_METERED_SENSOR_FILTER}
        GROUP BY ALL
        HAVING count(DISTINCT sensor) = 4
    ),
    grid AS (SELECT device_id, origin, unnest(range((horizon - origin - 1) // {width})) AS window_no FROM clocks),
    sums AS (
        SELECT device_id, greatest(epoch_us(ts) - origin - 1, 0) // {width} AS window_no,
               sum(kwh) AS energy, sum(dt) AS dt, sum(unit) AS units
        FROM ({increments_sql}) JOIN clocks USING (device_id)
        GROUP BY ALL
    ),
    totals AS (
        SELECT device_id, window_no, make_timestamptz(origin + window_no * {width}) AS window_start,
               make_timestamptz(origin + (window_no + 1) * {width}) AS window_end, coalesce(energy, 0) AS kwh,
               coalesce(sum(energy) OVER device, 0) AS total_kwh,
               coalesce(sum(units) OVER device, 0)::BIGINT AS quantity, coalesce(sum(dt) OVER device, 0) AS elapsed
        FROM grid LEFT JOIN sums USING (device_id, window_no)
        WINDOW device AS (PARTITION BY device_id ORDER BY window_no)
    )
    SELECT * EXCLUDE (elapsed), 0.145 * total_kwh AS energy_price, {fixed_rate} * elapsed AS fixed_cost,
           200 * greatest(0, 1 - quantity / {min_quantity}) AS risk_cost,
           energy_price + fixed_cost + risk_cost AS total_price,
           energy_price / greatest(quantity, 1) AS energy_per_unit,
           fixed_cost / greatest(quantity, 1) AS fixed_per_unit,
           risk_cost / greatest(quantity, 1) AS risk_per_unit,
           total_price / greatest(quantity, 1) AS price_per_unit
    FROM totals"""


_FIVE_SECOND_BILLS = _bills_sql(_usage_increments_sql(), 5_000_000, 0.5, 200)
_CURRENT_DECREASED = (
    "current_1 < lag(current_1) OVER device AND lag(current_1) OVER device <> 0"
)

USAGE_BILLS = f"SELECT * EXCLUDE (window_no) FROM ({_FIVE_SECOND_BILLS})"

_DOWNSAMPLED_ON_ARRIVAL = f"""
{SAMPLES_CTE},
winners AS (
    SELECT device_id, sensor, make_timestamptz(start) AS ts,
           CASE sensor WHEN 'voltage_1' THEN last(value ORDER BY us, seq) ELSE avg(value) END AS value
    FROM ({arrival_windows_sql('samples', 5_000_000)})
    WHERE reason IS NULL AND start + 5000000 < newest AND value IS NOT NULL
    GROUP BY device_id, sensor, start
)"""

BILLS_OF_DOWNSAMPLED_STREAM = f"""
SELECT * EXCLUDE (window_no)
FROM ({_bills_sql(_usage_increments_sql(), 5_000_000, 0.5, 200, _DOWNSAMPLED_ON_ARRIVAL, 'voltage_1 current_1 voltage_2 current_2')})
"""

BILLS_COUNTED_ON_CURRENT = f"""
SELECT device_id, window_end, kwh, total_kwh, quantity, fixed_cost, risk_cost, total_price, price_per_unit
FROM ({_bills_sql(_usage_increments_sql(is_unit=_CURRENT_DECREASED), 10_000_000, 0.0031623, 5760)})
"""

RAW_AND_COST_SERIES = f"""
SELECT 'raw' AS origin, device_id, sensor, seq, ts, CASE WHEN isfinite(value) THEN value END AS value
FROM readings
WHERE ts IS NOT NULL
UNION ALL
SELECT 'cost', device_id,
       unnest(['Current Consumption', 'Accumulated Consumption', 'Quantity', 'Consumption Price', 'Fix costs',
               'Risk costs', 'Total Price', 'Consumption/Quantity', 'Fix/Quantity', 'Risk/Quantity', 'Price/Unit']),
       window_no, window_end,
       unnest([kwh, total_kwh, quantity, energy_price, fixed_cost,
               risk_cost, total_price, energy_per_unit, fixed_per_unit, risk_per_unit, price_per_unit])
FROM ({_FIVE_SECOND_BILLS})
"""

ALIGNED_SENSORS = f"WITH {DEDUPED_READINGS_CTE} FROM ({_aligned_rows_sql('winners')})"

HOURLY_ENERGY = f"""
WITH {DEDUPED_READINGS_CTE}
SELECT device_id, date_trunc('hour', ts) AS hour_start,
       sum(voltage_1 * current_1 * dt / 3600000) AS kwh_1, sum(voltage_2 * current_2 * dt / 3600000) AS kwh_2,
       sum(dt) AS seconds, sum(unit)::BIGINT AS quantity,
       max(voltage_1 * current_1 + voltage_2 * current_2) / 1000 AS peak_kw
FROM ({_usage_increments_sql()})
GROUP BY ALL
"""

PRODUCTION_CYCLES = f"""
WITH {DEDUPED_READINGS_CTE},
additions AS ({_usage_increments_sql()}),
cycles AS (
    SELECT device_id, row_number() OVER device AS cycle_no, ts AS start_ts, lead(ts) OVER device AS end_ts
    FROM additions
    WHERE unit = 1
    WINDOW device AS (PARTITION BY device_id ORDER BY ts)
)
SELECT c.*, sum(dt) AS seconds, sum(kwh) AS kwh, 0.145 * sum(kwh) + 0.5 * sum(dt) AS cost
FROM cycles c JOIN additions a ON a.device_id = c.device_id AND a.ts > c.start_ts AND a.ts <= c.end_ts
GROUP BY ALL
"""

DAILY_STATEMENTS = f"""
WITH {DEDUPED_READINGS_CTE},
days AS (
    SELECT device_id, ts::DATE AS bill_date, sum(kwh) AS kwh, sum(dt) AS seconds, sum(unit)::BIGINT AS quantity
    FROM ({_usage_increments_sql()})
    GROUP BY ALL
)
SELECT *, 200 * greatest(0, 1 - quantity / 5760) AS risk_cost,
       0.145 * kwh + 0.0031623 * seconds + risk_cost AS total_price
FROM days
"""

ENERGY_BY_SITE = f"""
WITH {DEDUPED_READINGS_CTE},
latest AS (
    SELECT device_id, try_cast(last(metadata ORDER BY seq) AS JSON) -> '$.site' AS site FROM readings GROUP BY ALL
),
sited AS (
    SELECT *, CASE json_type(latest.site) WHEN 'VARCHAR' THEN latest.site ->> '$' ELSE '' END AS place,
           ts::DATE::VARCHAR AS date
    FROM ({_usage_increments_sql()}) JOIN latest USING (device_id)
)
SELECT CASE grouping(place, date) WHEN 0 THEN 'site_day' WHEN 1 THEN 'site' ELSE 'fleet' END AS level,
       coalesce(place, 'all') AS site, coalesce(date, 'all') AS bill_day, count(DISTINCT device_id) AS n_devices,
       sum(kwh) AS kwh, sum(unit)::BIGINT AS quantity, 0.145 * sum(kwh) AS energy_price
FROM sited
GROUP BY ROLLUP (place, date)
HAVING count(*) > 0
"""

RAW_AND_COARSE_TOTALS = f"""
WITH {DEDUPED_READINGS_CTE},
means AS (
    SELECT device_id, sensor, make_timestamptz(us - (us - origin) % 5000000) AS ts, avg(value) AS value
    FROM (SELECT *, epoch_us(ts) AS us, min(epoch_us(ts)) OVER (PARTITION BY device_id, sensor) AS origin FROM winners)
    GROUP BY 1, 2, 3
),
raw AS (SELECT device_id, sum(kwh) AS kwh, sum(unit) AS units FROM ({_usage_increments_sql()}) GROUP BY ALL),
coarse AS (
    SELECT device_id, sum(kwh) AS kwh, sum(unit) AS units
    FROM ({_usage_increments_sql('means', 'lag(voltage_1) OVER device - voltage_1 >= 0.000001')})
    GROUP BY ALL
),
devices AS (SELECT device_id FROM winners WHERE {_METERED_SENSOR_FILTER} GROUP BY ALL HAVING count(DISTINCT sensor) = 4)
SELECT device_id, coalesce(raw.kwh, 0) AS raw_kwh, coalesce(coarse.kwh, 0) AS coarse_kwh,
       coalesce(raw.units, 0)::BIGINT AS raw_quantity, coalesce(coarse.units, 0)::BIGINT AS coarse_quantity,
       coarse_kwh / nullif(raw_kwh, 0) AS kwh_ratio
FROM devices LEFT JOIN raw USING (device_id) LEFT JOIN coarse USING (device_id)
"""
