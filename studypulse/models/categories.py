"""Suggest a dashboard category for activities missing from the manually maintained lookup table."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studypulse.functions.dates import seconds_between
from studypulse.functions.text import is_not_blank
from studypulse.models.learning import TEST, TRAIN
from studypulse.operators.timeline import with_window_measures, sum_preceding
from studypulse.sources.control_sheet import ControlSheet
from studypulse.sources.inputs import Inputs
from studypulse.storage.folders import materialize

NEW = "new"
_TEST_EVERY = 5


def extract_activity_features(activities: DataFrame) -> DataFrame:
    """Extract feature tokens (``clues``) for each activity name.

    The tokens are the words of the name, plus the title words, type, subtype, and bucketed item count
    and duration of its most common variant.
    """
    variant_cols = ("activity_title", "activity_type", "activity_subtype")
    log_items = F.log2(F.col("total_items"))
    log_seconds = F.log2(seconds_between("date_created", "date_completed"))
    variants = (
        activities.filter(is_not_blank("activity_name"))
        .groupBy("activity_name", *variant_cols)
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(log_items).alias("items"),
            F.avg(log_seconds).alias("seconds"),
        )
    )
    modes = variants.groupBy("activity_name").agg(
        F.max(F.struct("n_rows", *variant_cols, "items", "seconds")).alias("it")
    )

    def tokenize(col_name: str) -> Column:
        return F.regexp_extract_all(
            F.lower(F.coalesce(col_name, F.lit(""))), F.lit(r"\p{L}+"), 0
        )

    attributes = {
        "type": F.col("it.activity_type"),
        "subtype": F.col("it.activity_subtype"),
        "items": F.floor("it.items"),
        "seconds": F.floor("it.seconds"),
    }
    tags = F.array(
        *[F.concat_ws("=", F.lit(name), value) for name, value in attributes.items()]
    )
    tokens = F.concat(tokenize("activity_name"), tokenize("it.activity_title"), tags)
    return modes.select("activity_name", tokens.alias("clues"))


def split_labels(activity_names: DataFrame, sheet: ControlSheet) -> DataFrame:
    """Return names with a ``category`` in the lookup, holding out every fifth (in code point order) for testing."""
    labelled_df = activity_names.join(
        sheet.for_join(sheet.category_by_name().dropna()), "activity_name"
    )
    labels = labelled_df.select("activity_name", "category", F.lit(0).alias("all"))
    indexed_df = with_window_measures(
        labels, ["all"], ["activity_name"], n_earlier=sum_preceding(F.lit(1))
    )
    split = F.when((F.col("n_earlier") + 1) % _TEST_EVERY == 0, TEST).otherwise(TRAIN)
    return materialize(
        indexed_df.select("activity_name", "category", split.alias("split")), "labels"
    )


def suggest_categories(activities: DataFrame, sheet: ControlSheet) -> DataFrame:
    """Return every activity name with its lookup category, if any, and the category predicted by naive Bayes."""
    features_df = materialize(extract_activity_features(activities), "activity-clues")
    labels = split_labels(features_df, sheet)
    dataset = features_df.join(labels, "activity_name", "left").fillna({"split": NEW})
    if labels.isEmpty():
        predictions = dataset.withColumn(
            "suggested_category", F.lit(None).cast("string")
        )
    else:
        stages = [
            StringIndexer(inputCol="category", outputCol="label"),
            CountVectorizer(inputCol="clues", outputCol="features", binary=True),
            NaiveBayes(smoothing=0.1),
        ]
        indexer, vectorizer, model = (
            Pipeline(stages=stages).fit(dataset.filter(F.col("split") == TRAIN)).stages
        )
        to_category = IndexToString(
            inputCol="prediction", outputCol="suggested_category", labels=indexer.labels
        )
        predictions = to_category.transform(
            model.transform(vectorizer.transform(dataset))
        )
    return predictions.select(
        "activity_name", "category", "split", "suggested_category"
    )


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a dashboard category for every activity name, using the lookup table as training labels."""
    inputs = Inputs.open(spark, data_dir)
    return suggest_categories(inputs.warehouse["activities"], inputs.sheet)
