"""Batch jobs that anonymise historical readings and message envelopes."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import rejects
from millrace.config import Settings
from millrace.functions.bins import bin_index
from millrace.functions.text import join_sorted
from millrace.functions.times import SECOND
from millrace.operators import distortion
from millrace.operators.anonymize import anonymize, anonymize_by_time
from millrace.operators.mask_policy import MaskPolicy
from millrace.operators.messages import hide
from millrace.readings import SERIES_KEY, filter_numeric
from millrace.sinks.envelopes import build_data_json, envelope_text
from millrace.sinks.history import store_history
from millrace.sinks.workspace import Workspace
from millrace.sources import envelopes, landed, messages

# Spark redacts config values from its logs when the key contains "secret".
SEED_CONFIG_KEY = "spark.millrace.noise.secret"
SEED_ENV_VAR = "MILLRACE_NOISE_SECRET"

CONFIDENTIAL_SENSORS = ("operator_badge", "door")
BIN_EDGES = (0.0, 10.0, 20.0, 30.0, 40.0, 50.0)

HIDE_RULE = {"name": "hider"}
PASSTHROUGH_RULE = {"name": None}
EVERY_FIFTH_RULE = {"name": "skip_n", "N": 5}
THRESHOLD_RULE = {
    "name": "thresholder",
    "window": 5,
    "threshold": [3, 7],
    "substitution": [3, 7],
}
INTEGER_NOISE_RULE = {
    "name": "randomizer",
    "window": 5,
    "distribution": {"name": "random", "range": [1, 100]},
}
BINNING_RULE = {"name": "categorizer", "cats": BIN_EDGES, "labels": [1, 2, 3, 4, 5]}

THRESHOLD_POLICY = {
    "default": {
        "name": "thresholder",
        "window": 5,
        "threshold": [100, 200],
        "substitution": [120, 180],
    },
    "pressure": THRESHOLD_RULE,
    "vibration": THRESHOLD_RULE,
}
MIXED_POLICY = {
    "default": THRESHOLD_RULE,
    "operator_badge": HIDE_RULE,
    "door": PASSTHROUGH_RULE,
    "voltage_1": EVERY_FIFTH_RULE,
    "spindle.temp": BINNING_RULE,
}

SAMPLE_COLUMNS = ("seq", *SERIES_KEY, "ts")


def resolve_noise_seed(spark: SparkSession, seed: str | None = None) -> str | None:
    """Return `seed`, falling back to the Spark config, then the environment. Noise rules fail without a seed."""
    return (
        str(seed)
        if seed is not None
        else spark.conf.get(SEED_CONFIG_KEY, None) or os.environ.get(SEED_ENV_VAR)
    )


def hide_sensors(
    spark: SparkSession, data_dir: str, sensors: tuple[str, ...] = CONFIDENTIAL_SENSORS
) -> DataFrame:
    """Remove confidential sensors from envelopes and forward the rest unchanged."""
    valid_envelopes = rejects.accepted(
        envelopes.unpack_envelopes(messages.read(spark, data_dir, "envelopes"))
    )
    sensor_lists = F.col("lists")
    return hide(valid_envelopes, sensors).select(
        "msg_id",
        "msg_key",
        join_sorted(F.map_keys(sensor_lists)).alias("sensor_names"),
        envelopes.element_count(sensor_lists).alias("n_samples"),
        "n_hidden",
        envelope_text(
            F.col("metadata"), build_data_json(sensor_lists), F.col("extras")
        ).alias("payload"),
    )


def threshold_values(
    spark: SparkSession, data_dir: str, policy: Settings = THRESHOLD_POLICY
) -> DataFrame:
    """Replace out-of-range values with the configured lower or upper substitute."""
    return _anonymize_readings(spark, data_dir, policy).select(
        *SAMPLE_COLUMNS, "value", "value_raw"
    )


def threshold_delete_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop values below the lower threshold and replace values above the upper threshold with their block mean."""
    policy = {"default": THRESHOLD_RULE | {"substitution": ["delete", "mean"]}}
    return _anonymize_readings(spark, data_dir, policy).select(
        *SAMPLE_COLUMNS, "value", "value_raw"
    )


def every_nth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep every fifth sample of each series."""
    return _anonymize_readings(spark, data_dir, {"default": EVERY_FIFTH_RULE}).select(
        *SAMPLE_COLUMNS, "value", "value_raw"
    )


def add_noise(spark: SparkSession, data_dir: str, seed: str | None = None) -> DataFrame:
    """Add a random integer from 1 to 99 to each value. The noise is deterministic for a given seed."""
    anonymized = _anonymize_readings(
        spark,
        data_dir,
        {"default": INTEGER_NOISE_RULE},
        resolve_noise_seed(spark, seed),
    )
    return anonymized.select(*SAMPLE_COLUMNS, "value", "value_raw")


def noise_window_dist(
    spark: SparkSession, data_dir: str, seed: str | None = None
) -> DataFrame:
    """Add Gaussian noise scaled to the standard deviation of each ten-sample block."""
    policy = {
        "default": {
            "name": "randomizer",
            "window": 10,
            "distribution": {"name": "win_dist", "std": 1},
        }
    }
    return _anonymize_readings(
        spark, data_dir, policy, resolve_noise_seed(spark, seed)
    ).select(*SAMPLE_COLUMNS, "block_no", "value")


def bin_edges(
    spark: SparkSession, data_dir: str, edges: tuple[float, ...] = BIN_EDGES
) -> DataFrame:
    """Map values to 1-based bin labels. Out-of-range values are clamped in `label_clamped`, null in `label_strict`."""
    labels = (
        (bin_index(F.col("value"), F.lit(list(edges)), F.lit(clamp)) + 1).alias(name)
        for name, clamp in (("label_clamped", True), ("label_strict", False))
    )
    return filter_numeric(landed.readings(spark, data_dir)).select(
        *SAMPLE_COLUMNS, *labels
    )


def bin_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map values to equal-width bin indexes, with an unbounded bin at each end."""
    policy = {
        "default": {
            "name": "categorizer",
            "cats": {"low": -30, "high": 130, "num": 50},
            "keep_nulls": True,
        }
    }
    return _anonymize_readings(spark, data_dir, policy).select(
        *SAMPLE_COLUMNS, F.col("value").cast("int").alias("bin_index")
    )


def anonymize_time_window(
    spark: SparkSession,
    data_dir: str,
    policy: Settings = MIXED_POLICY,
    seconds: int = 5,
    seed: str | None = None,
) -> DataFrame:
    """Anonymise each sensor with its configured method, returning only samples in closed time windows."""
    readings = landed.readings(spark, data_dir)
    anonymized = anonymize_by_time(
        readings,
        MaskPolicy.from_config(policy),
        seconds * SECOND,
        resolve_noise_seed(spark, seed),
    )
    return anonymized.select(*SAMPLE_COLUMNS, "window_start", "value", "value_raw")


def policy_anonymize(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: str | None = None,
) -> DataFrame:
    """Anonymise the history according to the policy table and write a shareable copy without metadata.

    Invalid policy entries are written to the `configuration_errors` table, and their sensors are excluded.
    """
    policy = MaskPolicy.from_table(landed.read(spark, data_dir, "sensor_policies"))
    seed = resolve_noise_seed(spark, seed)
    anonymized = anonymize(landed.readings(spark, data_dir), policy, seed)
    out = Workspace(spark, out_dir).output(
        "anonymizer", landed.paths(data_dir, "readings", "sensor_policies")
    )
    if policy.needs_seed:
        out.workspace.pin_seed(seed)
    out.store("configuration_errors", policy.errors)
    columns = [*SAMPLE_COLUMNS, "value", "value_raw"]
    return store_history(anonymized.select(*columns), out, "shareable").select(*columns)


def anonymization_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the per-sensor distortion from thresholding, thinning and binning, to help choose a policy."""
    estimates = {
        "threshold": distortion.estimate_after_clamping(*THRESHOLD_RULE["threshold"]),
        "thin": distortion.estimate_after_thinning(EVERY_FIFTH_RULE["N"]),
        "bin": distortion.estimate_after_binning(BIN_EDGES),
    }
    return distortion.measure_distortion(landed.readings(spark, data_dir), estimates)


def _anonymize_readings(
    spark: SparkSession, data_dir: str, policy: Settings, seed: str | None = None
) -> DataFrame:
    return anonymize(
        landed.readings(spark, data_dir), MaskPolicy.from_config(policy), seed
    )
