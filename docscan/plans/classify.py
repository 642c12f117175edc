"""Specialty classification: learn a record's specialty from its transcription with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docscan.functions.text import TOKEN_PATTERN
from docscan.operators.search import distinct_records
from docscan.session import read_table, shared_dir

# Share of records held out for measuring accuracy, chosen by a hash of the record id.
HOLDOUT_BUCKETS = 5
# Hashed feature space: a naive Bayes model keeps one dense vector of this size per class.
FEATURES = 1 << 16


def specialty_label(col: str = "medical_specialty"):
    """The specialty as a class label: trimmed and lower-cased, so spelling variants share a class."""
    return F.lower(F.trim(F.col(col)))


def featurizer(features: int = FEATURES) -> Pipeline:
    """Tokens → hashed term counts → TF-IDF; the hashed space keeps the model's size fixed
    however large the vocabulary grows."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="keep"),
            RegexTokenizer(inputCol="transcription", outputCol="words", pattern=TOKEN_PATTERN, gaps=False, toLowercase=True),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features"),
        ]
    )


def specialty_classification(spark: SparkSession, tables_dir: str, smoothing: float = 0.5) -> DataFrame:
    """Per distinct record: its specialty, the predicted one, whether it was held out, and the
    held-out accuracy of the model (the share of held-out records predicted right).

    Multinomial naive Bayes fits by one aggregation over the training rows. Features are
    computed once and kept (memory, then disk) for the fit and the predictions; the predictions
    are checkpointed, so the accuracy and the returned rows do not repeat the work.
    """
    records = distinct_records(read_table(spark, tables_dir, "records").select("record_id", "medical_specialty", "transcription"))
    data = records.select(
        "record_id",
        "medical_specialty",
        F.coalesce("transcription", F.lit("")).alias("transcription"),
        specialty_label().alias("label_text"),
        (F.pmod(F.xxhash64("record_id"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("held_out"),
    )
    shaping = featurizer().fit(data.filter(~F.col("held_out")))
    labels = shaping.stages[0].labels
    features = shaping.transform(data).select("record_id", "medical_specialty", "label_text", "held_out", "label", "features")
    features = features.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial").fit(
            features.filter(~F.col("held_out"))
        )
        shared_dir(spark)
        predicted = IndexToString(inputCol="prediction", outputCol="predicted_specialty", labels=labels).transform(
            model.transform(features)
        ).select(
            "record_id", "medical_specialty", "label_text", "predicted_specialty", "held_out",
            (F.col("label_text") == F.col("predicted_specialty")).alias("correct"),
        ).checkpoint(eager=True)
    finally:
        features.unpersist()
    held = predicted.filter("held_out").agg(F.avg(F.col("correct").cast("double"))).first()[0]
    return predicted.drop("label_text").withColumn("held_out_accuracy", F.lit(held).cast("double"))
