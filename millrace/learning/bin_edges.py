"""Quantile (equal-frequency) binning of sensor values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.bins import bin_index
from millrace.operators.mask_policy import MaskPolicy
from millrace.operators.relational import prepare_lookup
from millrace.readings import filter_numeric

# The relative rank error of a bin edge is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def learn_binning_policy(readings: DataFrame, n_bins: int) -> DataFrame:
    """Build an anonymiser policy table with quantile bins labelled 1 to `n_bins` for each sensor."""
    quantiles = [i / n_bins for i in range(n_bins + 1)]
    settings = F.struct(
        F.percentile_approx("value", quantiles, PERCENTILE_ACCURACY).alias("cats"),
        F.lit(list(range(1, n_bins + 1))).alias("labels"),
    )
    return (
        filter_numeric(readings)
        .groupBy("sensor")
        .agg(F.to_json(settings).alias("settings"))
        .select(
            F.lit(MaskPolicy.COMPONENT).alias("component"),
            "sensor",
            F.lit("categorizer").alias("method_name"),
            F.lit(None).cast("string").alias("window_size"),
            "settings",
        )
    )


def with_bin_labels(readings: DataFrame, policy: DataFrame) -> DataFrame:
    """Add the bin `label` of each numeric reading from a learned policy.

    The policy grows with the number of sensors, so it is joined rather than collected to the driver.
    """
    bins = policy.select(
        "sensor",
        F.from_json("settings", "cats array<double>, labels array<int>").alias("bins"),
    )
    label = F.get(
        "bins.labels", bin_index(F.col("value"), F.col("bins.cats"), clamp=F.lit(True))
    )
    return (
        filter_numeric(readings)
        .join(prepare_lookup(bins), "sensor")
        .withColumn("label", label)
        .drop("bins")
    )
