"""Hierarchy-path suggestions for materials that have none.

Materials whose hierarchy id is NULL or names no hierarchy row cannot enter the
catalogue. This job learns, from the materials that are classified, which words of
a description go with which hierarchy path, and proposes a path for the others
with the model's confidence, for a person to confirm.

The model is Spark ML's multinomial naive Bayes over hashed word counts: training
is one distributed aggregation of per-path word counts (the model is a matrix of
paths x hashed words, so its size is bounded by ``num_features`` and the number of
paths, not by the data), and scoring is a map over the unclassified materials.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SourceTables

# Words are runs of letters or digits in any script, so accented words stay whole.
WORD_SPLIT = r"[^\p{L}\p{N}]+"


def _described(material: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", F.col("materialdescricao"), F.col("materialconciddesc"), F.col("materialcaract"))
    return material.select("materialid", "materialhierarquiaid", text.alias("text"))


def labelled_materials(src: SourceTables) -> tuple[DataFrame, DataFrame]:
    """(classified materials with their path, materials with no usable path)."""
    h = src.hierarquia.select(F.col("hierarquiaid").alias("materialhierarquiaid"),
                              F.col("hierarquiaconcatniveis").alias("path"))
    m = _described(src.material).join(h, "materialhierarquiaid", "left")
    known = m.where(F.col("path").isNotNull())
    unknown = m.where(F.col("path").isNull()).drop("path")
    return known, unknown


def fit_path_model(classified: DataFrame, num_features: int = 1 << 14, smoothing: float = 1.0) -> PipelineModel:
    """Fit the word-count model on materials with a known ``path``."""
    stages = [
        StringIndexer(inputCol="path", outputCol="label", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD_SPLIT, toLowercase=True),
        HashingTF(inputCol="words", outputCol="features", numFeatures=num_features),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ]
    return Pipeline(stages=stages).fit(classified)


def suggest_paths(model: PipelineModel, materials: DataFrame) -> DataFrame:
    """Suggested path and its probability for each material in ``materials``."""
    labels = model.stages[0].labels
    scored = model.transform(materials.withColumn("path", F.lit(None).cast("string")))
    to_path = IndexToString(inputCol="prediction", outputCol="suggested_path", labels=labels)
    return (to_path.transform(scored)
            .select("materialid", "suggested_path",
                    F.array_max(vector_to_array("probability")).alias("confidence")))


def material_group_suggestion(src: SourceTables) -> DataFrame:
    known, unknown = labelled_materials(src)
    model = fit_path_model(known)
    return suggest_paths(model, unknown)


def run_material_group_suggestion(spark: SparkSession, source_dir: str) -> DataFrame:
    return material_group_suggestion(SourceTables(spark, source_dir))
