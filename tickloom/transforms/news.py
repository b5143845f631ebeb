"""News headlines: title trimming, keyword flags and deduplication."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from tickloom.functions.labels import keyword_flags
from tickloom.functions.text import strip
from tickloom.operators.picking import top_per_key

ARTICLE_KEY = ("symbol", "title")


def filter_valid_headlines(rows: DataFrame) -> DataFrame:
    """Keep headlines with a non-null symbol and title, and trim the title. Does not deduplicate."""
    return _drop_null_keys(rows).withColumn("title", strip("title"))


def with_title_features(rows: DataFrame) -> DataFrame:
    """Add the title's length in code points and its keyword flags."""
    return rows.withColumns(
        {"title_length": length("title").cast("long"), **keyword_flags("title")}
    )


def clean_articles(rows: DataFrame) -> DataFrame:
    """Drop null keys, keep the first row to arrive per symbol and trimmed title, and add title features."""
    return _articles(_drop_null_keys(rows), (), "headline_id")


def transform_news(
    rows: DataFrame,
    as_of: datetime,
    within: Sequence[str] = (),
    arrival: str = "headline_id",
) -> DataFrame:
    """Build the rows of the news table, keeping the first by ``arrival`` per symbol and trimmed title.

    Null symbols and titles are kept and compare as equal. ``within`` adds columns, such as the run,
    to the deduplication key.
    """
    return _articles(rows, within, arrival).withColumn("transformed_at", lit(as_of))


def _drop_null_keys(rows: DataFrame) -> DataFrame:
    return rows.filter(col("symbol").isNotNull() & col("title").isNotNull())


def _articles(rows: DataFrame, within: Sequence[str], arrival: str) -> DataFrame:
    trimmed_df = rows.drop("label").withColumn("title", strip("title"))
    return with_title_features(
        top_per_key(trimmed_df, [*within, *ARTICLE_KEY], [arrival])
    )
