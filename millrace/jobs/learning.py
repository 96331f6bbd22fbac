"""Jobs that fit settings and models to historical data."""

import uuid
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import MINUTE, floor_timestamp, parse_timestamp
from millrace.jobs.grading import VIBRATION_LIMITS, WORKPIECES, valid_facts
from millrace.learning import baseline, bin_edges, grades, modes
from millrace.operators.alignment import select_sensors
from millrace.plans.processors import RuleRoute
from millrace.readings import SERIES_KEY
from millrace.session import materialize
from millrace.sinks.workspace import Workspace
from millrace.sources import landed

TEST_SPLIT_START = datetime(2024, 3, 6, tzinfo=timezone.utc)


def learned_bin_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_bins: int = 5
) -> DataFrame:
    """Learn quantile bins per sensor, store them as an anonymiser policy, and apply it to all numeric values."""
    out = Workspace(spark, out_dir).output(
        "bin-edges", landed.paths(data_dir, "readings"), n_bins
    )
    readings = landed.readings(spark, data_dir)
    policy = out.store(
        "sensor_policies", bin_edges.learn_binning_policy(readings, n_bins)
    )
    return bin_edges.with_bin_labels(readings, policy).select(
        "seq", *SERIES_KEY, "ts", "label"
    )


def learn_workpiece_grades(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_from: datetime = TEST_SPLIT_START,
) -> DataFrame:
    """Train a classifier on inspectors' verdicts to grade the workpieces that the fixed rules leave ungraded.

    Verdicts from `test_from` onwards form the test set. Test accuracy is reported with the saved model's path.
    """
    out = Workspace(spark, out_dir).output(
        "grade-model", landed.paths(data_dir, "fact_messages"), test_from
    )
    machine_ids = list(VIBRATION_LIMITS)
    verdict = F.when(F.col("quality_class").isin(grades.GRADES), F.col("quality_class"))
    is_test_period = parse_timestamp(F.col("timestamp")) >= test_from
    split = (
        F.when(verdict.isNull(), "unlabelled")
        .when(is_test_period, "test")
        .otherwise("train")
    )
    workpieces = materialize(
        valid_facts(spark, data_dir, RuleRoute.from_config(WORKPIECES))
        .select(F.col("seq").alias("msg_id"), "fact.*")
        .filter(F.col("machine_id").isin(machine_ids))
        .dropna(subset=grades.VIBRATION_LEVEL_COLUMNS)
        .select(
            "msg_id",
            "machine_id",
            *grades.VIBRATION_LEVEL_COLUMNS,
            split.alias("split"),
            verdict.alias("verdict"),
        )
    )

    model_path = f"{out.workspace.root}/models/grades-{uuid.uuid4().hex}"
    grades.train(workpieces.filter(F.col("split") == "train"), machine_ids).save(
        model_path
    )
    predictions = grades.predict(
        workpieces, PipelineModel.load(model_path), machine_ids
    )
    is_correct = (F.col("predicted") == F.col("verdict")).cast("double")
    n_test, accuracy = (
        predictions.filter(F.col("split") == "test")
        .agg(F.count("*"), F.avg(is_correct))
        .first()
    )
    out.report({"model": model_path, "test_rows": n_test, "accuracy": accuracy})
    return predictions.select("msg_id", "machine_id", "split", "verdict", "predicted")


def vibration_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of vibration on current draw for each machine, and count the anomalous samples."""
    readings = landed.readings(spark, data_dir)
    return baseline.fit_baselines(
        readings, load="current_1", response="vibration", min_pairs=20, deviations=4
    )


def operating_modes(spark: SparkSession, data_dir: str, n_modes: int = 3) -> DataFrame:
    """Cluster the fleet's current draw into operating modes (idle, normal, heavy), and label each machine per minute."""
    sensor_by_feature = {"mean_1": "current_1", "mean_2": "current_2"}
    mean_columns = (
        F.avg(F.when(F.col("sensor") == sensor, F.col("value"))).alias(name)
        for name, sensor in sensor_by_feature.items()
    )
    minute_means = materialize(
        select_sensors(
            landed.readings(spark, data_dir), list(sensor_by_feature.values())
        )
        .groupBy("device_id", floor_timestamp("ts", MINUTE).alias("minute_start"))
        .agg(*mean_columns)
        .dropna()
    )
    labelled = modes.with_modes(
        minute_means,
        list(sensor_by_feature),
        modes.fit_centroids(minute_means, list(sensor_by_feature), n_modes),
    )
    centroid_columns = (
        F.col("centre")[i].alias(f"centre_{i + 1}")
        for i in range(len(sensor_by_feature))
    )
    return labelled.select(*minute_means.columns, "mode_no", *centroid_columns)
