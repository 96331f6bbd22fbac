"""Workpiece grade classifier trained on inspectors' verdicts."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import get_shuffle_partitions

GRADES = ["A", "B", "C"]
VIBRATION_LEVEL_COLUMNS = [
    "vibration_level_1",
    "vibration_level_2",
    "vibration_level_3",
]


def train(training_df: DataFrame, machine_ids: Sequence[str]) -> PipelineModel:
    """Fit a decision tree that predicts `verdict`. Empty input yields a model that always predicts the best grade."""
    if training_df.isEmpty():
        return PipelineModel(
            [SQLTransformer(statement="SELECT *, 0D AS prediction FROM __THIS__")]
        )
    # Collapse identical examples into one weighted row. Fixed partitioning and sort order
    # make the tree's sampling reproducible.
    input_columns = ["machine_id", *VIBRATION_LEVEL_COLUMNS, "verdict"]
    examples = (
        training_df.groupBy(*input_columns)
        .agg(F.count("*").alias("weight"))
        .repartition(get_shuffle_partitions(training_df.sparkSession), *input_columns)
        .sortWithinPartitions(*input_columns)
        .withColumn("label", F.array_position(F.lit(GRADES), F.col("verdict")) - 1.0)
    )
    tree = DecisionTreeClassifier(
        weightCol="weight", maxDepth=10, maxBins=128, minInstancesPerNode=5, seed=0
    )
    return Pipeline(stages=[tree]).fit(_with_features(examples, machine_ids))


def predict(
    workpieces: DataFrame, model: PipelineModel, machine_ids: Sequence[str]
) -> DataFrame:
    """Add the `predicted` grade column."""
    predicted = F.get(F.lit(GRADES), F.col("prediction").cast("int")).alias("predicted")
    return model.transform(_with_features(workpieces, machine_ids)).select(
        *workpieces.columns, predicted
    )


def _with_features(workpieces: DataFrame, machine_ids: Sequence[str]) -> DataFrame:
    """Add `features`: the one-hot encoded machine ID and absolute vibration levels, as sign is irrelevant to quality."""
    machine_one_hot = (
        (F.col("machine_id") == machine_id).cast("double") for machine_id in machine_ids
    )
    magnitudes = (
        F.abs(F.col(column).cast("double")) for column in VIBRATION_LEVEL_COLUMNS
    )
    return workpieces.withColumn(
        "features", array_to_vector(F.array(*machine_one_hot, *magnitudes))
    )
