"""DuckDB reference queries for the Modbus and OPC UA poll ingestion jobs."""

REGISTER_READINGS = """
SELECT poll_id, start_address + generate_subscripts(registers, 1) - 1 AS address, gateway_id,
       unit::VARCHAR AS device_id, topic AS sensor, ts, unnest(registers)::DOUBLE AS value
FROM modbus_polls
WHERE read_method IN ('read_input', 'read_holding')
"""

POLLED_READINGS = r"""
WITH pairs AS (
    SELECT poll_id, nodes[i] AS sensor, server_id, coalesce(source_ts[i], poll_ts) AS ts, node_values[i] AS value_raw
    FROM (SELECT *, generate_subscripts(node_values, 1) AS i FROM opcua_polls)
    WHERE sensor IS NOT NULL
    QUALIFY i = max(i) OVER (PARTITION BY poll_id, sensor)
)
SELECT poll_id, sensor, p.server_id, coalesce(n.parent_id, '') AS device_id, ts,
       CASE WHEN value_raw = 'true' THEN 1 WHEN value_raw = 'false' THEN 0
            WHEN regexp_full_match(value_raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(value_raw AS DOUBLE)) THEN value_raw::DOUBLE END AS value,
       value_raw
FROM pairs p LEFT JOIN opcua_nodes n ON n.server_id = p.server_id AND n.node_id = p.sensor
"""
