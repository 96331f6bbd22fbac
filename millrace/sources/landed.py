"""The landing zone: one Parquet file or directory per table, named `<table>.parquet`, read with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession

from millrace.files import escape_glob
from millrace.readings import READING_COLUMNS, clean_readings

MESSAGE_SCHEMA = (
    "msg_id bigint, topic string, msg_key string, payload string, landed_at timestamp"
)
SCHEMAS = {
    "readings": """
        seq bigint, device_id string, sensor string, ts timestamp, value double, value_raw string,
        metadata string, landed_at timestamp""",
    "envelopes": MESSAGE_SCHEMA,
    "foreign_messages": MESSAGE_SCHEMA,
    "fact_messages": MESSAGE_SCHEMA,
    "mqtt_messages": "seq bigint, topic string, payload binary, landed_at timestamp",
    "mqtt_mappings": """
        mapping_no bigint, topic string, converter_type string,
        streams array<struct<provider_id: string, provider_title: string, location: string,
                             stream_id: string, stream_title: string, measurement: string>>""",
    "opcua_nodes": """
        server_id bigint, node_id string, parent_id string, display_name string, node_class string,
        type_definition string, data_type_id int, node_access array<string>, user_access array<string>""",
    "opcua_changes": """
        change_id bigint, server_id bigint, node_id string, source_ts timestamp, value_json string,
        landed_at timestamp""",
    "opcua_polls": """
        poll_id bigint, server_id bigint, poll_ts timestamp, nodes array<string>, node_values array<string>,
        source_ts array<timestamp>""",
    "modbus_polls": """
        poll_id bigint, gateway_id bigint, ts timestamp, topic string, unit int, read_method string,
        start_address int, registers array<int>""",
    "csv_files": "file_id bigint, file_name string, content string",
    "sensor_policies": "component string, sensor string, method_name string, window_size string, settings string",
}


def paths(data_dir: str, *tables: str) -> list[str]:
    return [f"{data_dir}/{table}.parquet" for table in tables]


def read(
    spark: SparkSession, data_dir: str, table: str, schema_name: str | None = None
) -> DataFrame:
    """Read `table` with its declared schema, or with the schema declared for `schema_name` if given."""
    return spark.read.schema(SCHEMAS[schema_name or table]).parquet(
        *paths(escape_glob(data_dir), table)
    )


def stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `table` as a stream from its earliest file. All pending files form a single unordered micro-batch."""
    # The braces make this a glob pattern, which, unlike a plain path, can match a single file.
    return spark.readStream.schema(SCHEMAS[table]).parquet(
        f"{escape_glob(data_dir)}/{{{table}.parquet}}"
    )


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the historical readings for use by the operators."""
    return clean_readings(read(spark, data_dir, "readings")).select(*READING_COLUMNS)


def read_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(stream(spark, data_dir, "readings")).select(*READING_COLUMNS)
