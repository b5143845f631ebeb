"""Queries for the news and sentiment tab."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from tickloom.functions.display import minute_text
from tickloom.functions.labels import sentiment
from tickloom.operators.picking import top_overall
from tickloom.session import checkpoint

ARTICLE_DISPLAY_LIMIT = 20


def newest_articles(
    articles: DataFrame, count: int = ARTICLE_DISPLAY_LIMIT
) -> DataFrame:
    """Return the latest ``count`` articles across all stocks, with a sentiment label and their rank in ``place``."""
    detail_cols = ("symbol", "title", "url", "source", "scraped_at")
    flag_cols = ("has_bullish", "has_bearish")
    display_df = articles.select("headline_id", *detail_cols, *flag_cols)
    latest_df = top_overall(
        display_df, ["scraped_at", "headline_id", "symbol", "title"], count
    )
    scraped_text = minute_text("scraped_at").alias("scraped_text")
    return latest_df.select(
        "place", *detail_cols, scraped_text, *flag_cols, sentiment().alias("sentiment")
    )


def count_sentiments(articles: DataFrame) -> DataFrame:
    """Count bullish, bearish and neutral articles for the pie chart. The counts always sum to the article total.

    A title with both keywords counts as both bullish and bearish; Neutral is the total minus those two counts.
    """
    bullish = count_if("has_bullish")
    bearish = count_if("has_bearish")
    neutral = F.count("*") - bullish - bearish
    counts = articles.agg(
        bullish.alias("Bullish"), bearish.alias("Bearish"), neutral.alias("Neutral")
    )
    return counts.unpivot([], counts.columns, "sentiment", "article_count")


def count_sentiments_by_scope(
    articles: DataFrame, count: int = ARTICLE_DISPLAY_LIMIT
) -> DataFrame:
    """Return :func:`count_sentiments` for all articles and for the latest ``count``, labelled by ``scope``."""
    flags_df = checkpoint(
        articles.select("scraped_at", "headline_id", "has_bullish", "has_bearish")
    )
    latest_df = top_overall(flags_df, ["scraped_at", "headline_id"], count)
    overall_counts = count_sentiments(flags_df).select(lit("all").alias("scope"), "*")
    return overall_counts.unionByName(
        count_sentiments(latest_df).withColumn("scope", lit(f"latest_{count}"))
    )
