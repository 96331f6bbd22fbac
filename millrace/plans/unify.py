"""Load all protocols into one long-format table. Each source has its own writer and can be reloaded independently."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import rejects
from millrace.operators.relational import repartition_if_few_splits, union_all
from millrace.plans.producers import qualify
from millrace.session import materialize
from millrace.sinks.history import store_history
from millrace.sinks.workspace import Workspace
from millrace.sources import csv_logs, envelopes, landed, messages, modbus, mqtt, opcua

TABLE = "unified_readings"


@dataclass(frozen=True)
class Source:
    """An input source. `convert` takes the landing `tables` in order and returns validated readings (see `rejects`)."""

    name: str
    tables: Sequence[str]
    convert: Callable[..., DataFrame]
    settings: object = None

    def load(self, workspace: Workspace, data_dir: str) -> None:
        """Overwrite this source's rows in the unified and quarantine tables, unless they are already up to date."""
        out = workspace.output(
            self.name, landed.paths(data_dir, *self.tables), self.settings
        )
        if workspace.table(TABLE).has(out.load):
            return
        validated_df = self.convert(
            *(landed.read(workspace.spark, data_dir, table) for table in self.tables)
        )
        readings = out.accept(validated_df.drop("metadata", "sent_json"))
        columns = [
            F.lit(self.name).alias("source"),
            "device_id",
            "sensor",
            "ts",
            "seq",
            "value",
            "value_raw",
        ]
        store_history(readings.select(*columns), out, TABLE)


def build_sources(discovery: opcua.Discovery, layout: csv_logs.Layout) -> list[Source]:
    def convert_opcua_changes(changes: DataFrame, nodes: DataFrame) -> DataFrame:
        notifications = messages.deduplicate_messages(changes)
        return qualify(
            opcua.convert_changes(notifications, opcua.discover(nodes, discovery)),
            "server_id",
        )

    def convert_opcua_polls(polls: DataFrame, nodes: DataFrame) -> DataFrame:
        return qualify(
            opcua.convert_polls(repartition_if_few_splits(polls), nodes), "server_id"
        )

    def convert_csv_files(files: DataFrame) -> DataFrame:
        lines = materialize(
            csv_logs.parse_lines(
                csv_logs.table_lines(repartition_if_few_splits(files)), layout
            )
        )
        return union_all(
            [csv_logs.to_readings(rejects.accepted(lines)), rejects.rejected(lines)]
        )

    return [
        Source(
            "envelope",
            ["envelopes"],
            lambda df: envelopes.decode(messages.deduplicate_messages(df)),
        ),
        Source(
            "mqtt",
            ["mqtt_messages", "mqtt_mappings"],
            lambda df, mappings: mqtt.convert(repartition_if_few_splits(df), mappings),
        ),
        Source(
            "opcua_change",
            ["opcua_changes", "opcua_nodes"],
            convert_opcua_changes,
            discovery,
        ),
        Source("opcua_poll", ["opcua_polls", "opcua_nodes"], convert_opcua_polls),
        Source(
            "modbus",
            ["modbus_polls"],
            lambda df: qualify(
                modbus.convert(repartition_if_few_splits(df)), "gateway_id"
            ),
        ),
        Source("csv", ["csv_files"], convert_csv_files, layout),
    ]
