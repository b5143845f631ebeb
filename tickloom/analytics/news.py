"""News analytics: keyword trends, returns by sentiment and headline clustering."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    greatest,
    lag,
    lower,
    sequence,
    try_divide,
    unix_date,
    when,
)

from tickloom.functions.dates import utc_day
from tickloom.functions.labels import KEYWORDS, sentiment
from tickloom.functions.text import empty_as_null, strip
from tickloom.operators.components import connected_components
from tickloom.operators.indicators import daily_window, with_returns
from tickloom.operators.skew import salted_join
from tickloom.session import checkpoint


def compute_keyword_trends(articles: DataFrame) -> DataFrame:
    """Compute each keyword's daily match count, share of that day's articles and rolling 7-day total."""
    match_counts = [count_if(f"has_{keyword}").alias(keyword) for keyword in KEYWORDS]
    daily_counts = articles.groupBy(utc_day("scraped_at").alias("day")).agg(
        count("*").alias("articles"), *match_counts
    )
    window_7d = (
        Window.partitionBy("keyword")
        .orderBy(unix_date("day"))
        .rangeBetween(-6, Window.currentRow)
    )
    return daily_counts.unpivot(
        ["day", "articles"], list(KEYWORDS), "keyword", "matches"
    ).select(
        "day",
        "keyword",
        "matches",
        "articles",
        (col("matches") / col("articles")).alias("share"),
        F.sum("matches").over(window_7d).alias("matches_7d"),
    )


def compute_next_day_returns(
    articles: DataFrame, bars: DataFrame, max_days: int = 7
) -> DataFrame:
    """Aggregate the return of the first bar within ``max_days`` after each article, by stock and sentiment.

    Articles are pre-aggregated by day, and each bar is exploded into the article dates it applies to.
    This turns the next-bar lookup into an equi-join with a bounded number of rows per symbol and day.
    """
    article_counts = articles.groupBy(
        "symbol", utc_day("scraped_at").alias("day"), sentiment().alias("sentiment")
    ).count()
    lookback_start = greatest(
        lag("date").over(daily_window()), date_sub("date", max_days)
    )
    next_returns = (
        with_returns(bars, daily_window())
        .withColumn("since", lookback_start)
        .select(
            "symbol",
            "daily_return",
            explode(sequence("since", date_sub("date", 1))).alias("day"),
        )
    )
    weight = col("count")
    daily_return = col("daily_return")
    count_with_return = F.sum(when(daily_return.isNotNull(), weight).otherwise(0))
    return (
        article_counts.join(next_returns, ["symbol", "day"], "left")
        .groupBy("symbol", "sentiment")
        .agg(
            F.sum(weight).alias("articles"),
            count_with_return.alias("with_return"),
            F.sum(when(daily_return > 0, weight).otherwise(0)).alias("rises"),
            try_divide(F.sum(daily_return * weight), count_with_return).alias(
                "mean_return"
            ),
        )
    )


def cluster_headlines(headlines: DataFrame) -> DataFrame:
    """Cluster headlines into stories using connected components over shared titles and URLs.

    Rows with the same title collapse into one node, and nodes sharing a URL link to its minimum node ID.
    A frequent title or URL therefore adds at most one edge per node, avoiding pairwise edges.
    """
    title = empty_as_null(lower(strip("title"))).alias("title")
    df = headlines.select(
        "headline_id", "symbol", title, empty_as_null("url").alias("url")
    )
    title_nodes = (
        df.dropna(subset=["title"])
        .groupBy("title")
        .agg(F.min("headline_id").alias("node"))
    )
    df = salted_join(df, title_nodes, ["title"]).withColumn(
        "node", coalesce("node", "headline_id")
    )
    df = checkpoint(df.drop("title"))

    url_nodes = df.dropna(subset=["url"]).select("url", "node")
    url_hubs = url_nodes.groupBy("url").agg(
        F.min("node").alias("hub"), F.max("node").alias("highest")
    )
    shared_urls = url_hubs.filter(col("hub") < col("highest"))
    components = connected_components(
        salted_join(url_nodes, shared_urls, ["url"], "inner").select("node", "hub")
    )

    members = salted_join(df.drop("url"), components, ["node"])
    members = checkpoint(
        members.select(
            "headline_id", "symbol", coalesce("component", "node").alias("story")
        )
    )
    stories = members.groupBy("story").agg(
        F.min("headline_id").alias("story_id"),
        count("*").alias("story_rows"),
        count_distinct("symbol").alias("story_symbols"),
    )
    return salted_join(members.drop("symbol"), stories, ["story"], "inner").drop(
        "story"
    )
