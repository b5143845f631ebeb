"""Queries over the archive of headlines."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import news
from tickloom.functions.labels import KEYWORD_FLAGS, sentiment_count_exprs
from tickloom.models.sentiment import score_sentiment, train_sentiment
from tickloom.operators.batches import split_at
from tickloom.plans import AS_OF
from tickloom.session import new_scratch_path
from tickloom.sources.tables import read_table
from tickloom.transforms.news import clean_articles, transform_news
from tickloom.transforms.stocks import clean_bars


def news_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the full news archive: trim titles, add keyword flags and deduplicate."""
    article_cols = "headline_id", "symbol", "title", "url", "source", "title_length"
    articles = transform_news(read_table(spark, folder, "headlines"), AS_OF)
    return articles.select(
        *article_cols, *KEYWORD_FLAGS, "scraped_at", "transformed_at"
    )


def news_sentiment_by_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Count each stock's articles by sentiment, using the article list's label to avoid double counting."""
    return _articles(spark, folder).groupBy("symbol").agg(*sentiment_count_exprs())


def news_keyword_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily and trailing weekly counts of the ten keywords."""
    return news.compute_keyword_trends(_articles(spark, folder))


def news_next_day_return(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean return on the trading day after an article, per stock and sentiment."""
    return news.compute_next_day_returns(
        _articles(spark, folder), clean_bars(read_table(spark, folder, "stock_bars"))
    )


def news_story_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster headlines into stories, linking them across title and URL changes."""
    return news.cluster_headlines(read_table(spark, folder, "headlines"))


def news_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a sentiment model on the headlines before June 2024, and score all later ones with it."""
    train_df, holdout_df = split_at(
        read_table(spark, folder, "headlines"),
        "scraped_at",
        [datetime(2024, 6, 1, tzinfo=UTC)],
    )
    model_folder = new_scratch_path(spark, "sentiment-model")
    trained = train_sentiment(train_df, model_folder)
    scored_df = score_sentiment(holdout_df, model_folder if trained else None)
    return scored_df.select("headline_id", "label", "predicted", "confidence")


def _articles(spark: SparkSession, folder: str) -> DataFrame:
    return clean_articles(read_table(spark, folder, "headlines"))
