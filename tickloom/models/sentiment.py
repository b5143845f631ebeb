"""Headline sentiment classifier trained on reader labels, for titles the keyword rule cannot classify.

The model is multinomial naive Bayes over hashed unigrams and bigrams. Bigrams distinguish "narrows loss"
from "widens loss". Training is a single aggregation, and feature hashing keeps the model size fixed
regardless of vocabulary size.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    RegexTokenizer,
    SQLTransformer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, lit

from tickloom.functions.labels import SENTIMENTS
from tickloom.functions.text import strip
from tickloom.operators.skew import get_shuffle_partitions

NUM_HASH_FEATURES = 1 << 16


def filter_usable_headlines(headlines: DataFrame) -> DataFrame:
    """Trim titles and drop headlines whose title is null or empty."""
    return headlines.withColumn("title", strip("title")).filter(col("title") != "")


def train_sentiment(headlines: DataFrame, model_path: str) -> bool:
    """Train and save a model on the headlines that have a sentiment label. Return False if there are none."""
    labelled = filter_usable_headlines(headlines).filter(col("label").isin(*SENTIMENTS))
    labels = sorted(row.label for row in labelled.select("label").distinct().collect())
    if not labels:
        return False
    stages = [
        RegexTokenizer(
            inputCol="title", outputCol="words", pattern=r"\p{L}+", gaps=False
        ),
        NGram(inputCol="words", outputCol="pairs", n=2),
        SQLTransformer(
            statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__"
        ),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        NaiveBayes(labelCol="target"),
        IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
    ]
    train_df = labelled.select(
        "title", (array_position(lit(labels), col("label")) - 1).alias("target")
    )
    # Each task emits a full table of term counts, so use no more partitions than a shuffle would.
    num_partitions = max(
        get_shuffle_partitions(train_df),
        headlines.sparkSession.sparkContext.defaultParallelism,
    )
    Pipeline(stages=stages).fit(train_df.coalesce(num_partitions)).save(model_path)
    return True


def score_sentiment(headlines: DataFrame, model_path: str | None) -> DataFrame:
    """Add the ``predicted`` label and its probability, ``confidence``, by scoring only the title with a saved model.

    Without a model, every headline is labelled neutral with chance-level confidence.
    """
    usable = filter_usable_headlines(headlines)
    if model_path is None:
        return usable.withColumns(
            {"predicted": lit("neutral"), "confidence": lit(1 / len(SENTIMENTS))}
        )
    scored = PipelineModel.load(model_path).transform(usable)
    confidence = array_max(vector_to_array("probability")).alias("confidence")
    return scored.select(*usable.columns, "predicted", confidence)
