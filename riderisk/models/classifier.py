"""A random forest that predicts high-risk stations from their trip volume and borough."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riderisk.functions.categories import borough_code
from riderisk.operators.quantiles import table_quantile
from riderisk.operators.sampling import DEFAULT_SEED, uniform_draw
from riderisk.storage.tables import Table

FEATURES = ["trip_count", "b_code"]
TEST_FRACTION = Fraction(1, 5)

_STATIONS_PER_PARTITION = 20_000

# Declare both classes so the forest can be fitted even if the training split contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class RiskClassifier:
    """The fitted model and its ``prediction`` for each station in the train and test splits.

    If either class is missing from the data, ``model`` is None and ``predictions`` is empty.
    """

    model: PipelineModel | None
    predictions: DataFrame


def build_training_set(index: Table) -> DataFrame:
    """Return stations with a non-null borough, labelled 1 if their risk is above their median."""
    stations = Table(index.frame.filter("borough IS NOT NULL"))
    is_high_risk = F.col("risk_index") > table_quantile(stations, "risk_index", 0.5)
    return stations.frame.select(
        "name",
        "trip_count",
        borough_code().alias("b_code"),
        is_high_risk.cast("int").alias("is_high_risk"),
    )


def train_test_split(
    examples: DataFrame,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``ceil(n * test_fraction)`` random rows, else 'train'."""
    randomized = Table(examples.withColumn("draw", uniform_draw("name", seed)))
    test_size = math.ceil(randomized.rows * test_fraction)
    # The threshold is midway between the largest test draw and the smallest training draw.
    quantile = (test_size - 0.5) / max(randomized.rows - 1, 1)
    threshold = (
        table_quantile(randomized, "draw", min(quantile, 1.0)) if test_size else None
    )
    split = F.when(F.col("draw") <= threshold, "test").otherwise("train")
    return randomized.frame.withColumn("split", split).drop("draw")


def train_risk_classifier(
    index: Table, trees: int = 100, seed: int = DEFAULT_SEED
) -> RiskClassifier:
    """Fit the random forest on the training split and generate predictions for both splits."""
    examples = train_test_split(build_training_set(index), seed=seed)
    # At most half the stations are above the median, so the low-risk class is always present.
    if examples.filter("is_high_risk = 1").isEmpty():
        return RiskClassifier(
            None, examples.selectExpr("*", "0 AS prediction").filter("false")
        )
    forest = RandomForestClassifier(
        labelCol="is_high_risk",
        numTrees=trees,
        maxDepth=30,
        featureSubsetStrategy="1",
        seed=seed,
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]
    )
    # The forest's sampling depends on partitioning and row order, so fix both for reproducibility.
    num_partitions = math.ceil(index.rows / _STATIONS_PER_PARTITION)
    train_df = examples.filter("split = 'train'").repartition(num_partitions, "name")
    train_df = train_df.sortWithinPartitions("name")
    model = pipeline.fit(train_df.withMetadata("is_high_risk", _BINARY_LABEL_METADATA))
    predictions = model.transform(examples)
    return RiskClassifier(
        model,
        predictions.selectExpr(*examples.columns, "int(prediction) AS prediction"),
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute test-set accuracy and per-class, macro and weighted precision, recall and F1."""
    class_counts = (
        predictions.filter("split = 'test'")
        .selectExpr("is_high_risk", "prediction", "explode(array(0, 1)) AS class")
        .groupBy("class")
        .agg(
            F.expr("count_if(is_high_risk = class) AS support"),
            F.expr("count_if(prediction = class) AS predicted"),
            F.expr("count_if(is_high_risk = class AND prediction = class) AS correct"),
        )
    )
    # Every report row except accuracy is a weighted mean over one or both classes.
    report_rows = class_counts.selectExpr(
        "*",
        """stack(4, string(class), 1L, 'accuracy', 1L, 'macro avg', 1L, 'weighted avg', support)
           AS (label, weight)""",
    )
    metric_exprs = {
        "precision": "try_divide(correct, predicted)",
        "recall": "try_divide(correct, support)",
        "f1": "try_divide(2 * correct, predicted + support)",
    }
    report = report_rows.groupBy("label").agg(
        *[
            F.expr(f"sum({column}) AS {column}")
            for column in ("support", "predicted", "correct")
        ],
        *[
            F.expr(
                f"""IF(label = 'accuracy', sum(correct) / sum(support),
                          sum(weight * nvl({metric_expr}, 0)) / sum(weight)) AS {name}"""
            )
            for name, metric_expr in metric_exprs.items()
        ],
    )
    return report.orderBy("label")
