"""Replay quarantined MQTT messages after the mappings have changed.

A replay persists its outcomes before applying them. An interrupted replay is completed from those outcomes before
the next one starts, so no message is lost or published twice, even if the mappings change again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.relational import repartition_if_few_splits
from millrace.plans.producers import mqtt_envelopes
from millrace.sinks.tables import KeyedTable, Load
from millrace.sinks.workspace import Output, Workspace
from millrace.sources import mqtt


def replay_outcome_store(workspace: Workspace, producer: str) -> KeyedTable:
    """Return the table holding each replayed message's latest validation result and its `first_reason`."""
    return workspace.keyed_table(f"{producer}_replays", key=["seq"])


def replay_mqtt(
    workspace: Workspace,
    mappings: DataFrame,
    topic: str,
    producer: str = "mqtt",
    archive: str | None = None,
) -> None:
    """Publish the `producer`'s quarantined messages that are valid under `mappings` and remove them from quarantine.

    The rest stay quarantined with their new reason, and their original reason in `detail`. `topic` and `archive`
    must match the producer's, and the producer must not run concurrently.
    """
    outcome_table = replay_outcome_store(workspace, producer)
    quarantine = workspace.quarantine()
    mappings_hash = f"{(mappings.agg(F.bit_xor(F.xxhash64(F.to_json(F.struct('*'))))).first()[0] or 0) % 2**64:016x}"

    def apply_outcomes(load: Load) -> Load:
        outcomes_df = outcome_table.read_load(load)
        quarantine_load = Load(producer, load.key, complete=True)
        recovered_df = outcomes_df.filter(F.col("reason").isNull()).drop(
            "reason", "first_reason"
        )
        out = Output(workspace, load)
        out.publish(topic, mqtt_envelopes(recovered_df))
        if archive:
            out.store(archive, recovered_df)
        quarantined_df = quarantine.read(quarantine.loads(producer))
        outcome = F.struct("reason", F.col("first_reason").alias("detail")).alias(
            "verdict"
        )
        joined_df = quarantined_df.join(
            outcomes_df.select("seq", outcome), "seq", "left"
        )
        latest_outcome = F.coalesce("verdict", F.struct("reason", "detail"))
        updated_df = joined_df.withColumns(
            {name: latest_outcome[name] for name in ("reason", "detail")}
        )
        quarantine.write(
            updated_df.dropna(subset="reason").select(*quarantined_df.columns),
            quarantine_load,
        )
        return quarantine_load

    prior_loads = outcome_table.loads()
    if (
        prior_loads
        and [apply_outcomes(prior_loads[-1])] == quarantine.loads(producer)
        and prior_loads[-1].key.endswith(mappings_hash)
    ):
        return
    quarantined_df = quarantine.read(quarantine.loads(producer))
    validated_df = mqtt.convert(
        repartition_if_few_splits(
            quarantined_df.select("seq", "topic", F.col("raw").alias("payload"))
        ),
        mappings,
    )
    first_reasons = quarantined_df.select(
        "seq", F.coalesce("detail", "reason").alias("first_reason")
    )
    load = Load(f"{producer}-replay", f"replay{len(prior_loads)}-{mappings_hash}")
    outcome_table.write(
        validated_df.drop("payload", "raw").join(first_reasons, "seq"), load
    )
    apply_outcomes(load)
