"""Streaming job for news headlines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tickloom.functions.dates import utc_day
from tickloom.functions.labels import keyword_flags, sentiment_count_exprs
from tickloom.streaming.runner import for_each_batch
from tickloom.transforms.news import ARTICLE_KEY, filter_valid_headlines
from tickloom.warehouse import Warehouse
from tickloom.warehouse.specs import DatePartition, TableSpec

_BY_DAY = DatePartition("day", lambda: col("day"))

DAILY_ARTICLES = TableSpec(
    "daily_articles",
    "symbol string, title string, day date, headline_id bigint",
    period=_BY_DAY,
)
DAILY_SENTIMENT = TableSpec(
    "daily_sentiment",
    "symbol string, day date, articles bigint, bullish bigint, bearish bigint, neutral bigint",
    period=_BY_DAY,
)


def maintain_sentiment(headlines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain daily article counts by sentiment for each stock, deduplicating titles within each day."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table = warehouse.table(DAILY_ARTICLES)
        affected_df = table.read(
            table.insert_new(batch_df, [*ARTICLE_KEY, "day"], "headline_id").periods
        )
        counts = (
            affected_df.withColumns(keyword_flags("title"))
            .groupBy("symbol", "day")
            .agg(*sentiment_count_exprs())
        )
        warehouse.table(DAILY_SENTIMENT).refresh_periods(counts)

    valid_df = filter_valid_headlines(headlines).select(
        *ARTICLE_KEY, utc_day("scraped_at").alias("day"), "headline_id"
    )
    return for_each_batch(valid_df, warehouse, DAILY_SENTIMENT.name, process_batch)
