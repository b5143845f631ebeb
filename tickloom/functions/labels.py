"""Price and headline classification: price buckets, keyword flags and rule-based sentiment."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count, count_if, lit, lower, when

from tickloom.functions import ColumnOrName, as_column

# Crypto price buckets as (name, exclusive lower bound in USD).
PRICE_BUCKETS = (("low", 0), ("medium", 100), ("high", 1000), ("very_high", 10000))

# Keywords to flag in headlines.
KEYWORDS = (
    "earnings",
    "merger",
    "acquisition",
    "revenue",
    "profit",
    "loss",
    "growth",
    "decline",
    "bullish",
    "bearish",
)
KEYWORD_FLAGS = tuple(f"has_{word}" for word in KEYWORDS)
SENTIMENTS = ("bullish", "bearish", "neutral")


def price_category(price: ColumnOrName) -> Column:
    """Return the price bucket, or null for a non-positive price. Upper bounds are inclusive."""
    price = as_column(price)
    return coalesce(
        *(
            when(price > lower_bound, name)
            for name, lower_bound in reversed(PRICE_BUCKETS)
        )
    )


def keyword_flags(
    title: ColumnOrName, keywords: Sequence[str] = KEYWORDS, whole_words: bool = False
) -> dict[str, Column]:
    """Build one ``has_WORD`` column per lower-case keyword, false for a null title.

    Keywords match as substrings, so "loss" matches "glossy", unless ``whole_words`` is set.
    """
    lower_title = lower(coalesce(title, lit("")))
    return {
        f"has_{word}": (
            lower_title.rlike(rf"(?U)\b{re.escape(word)}\b")
            if whole_words
            else lower_title.contains(word)
        )
        for word in keywords
    }


def sentiment() -> Column:
    """Derive the sentiment label from the keyword flags. Bullish takes precedence if both are set."""
    return (
        when(col("has_bullish"), "bullish")
        .when(col("has_bearish"), "bearish")
        .otherwise("neutral")
    )


def sentiment_count_exprs() -> list[Column]:
    """Return aggregate expressions for total and per-sentiment article counts. Requires the keyword flags."""
    label_counts = [count_if(sentiment() == label).alias(label) for label in SENTIMENTS]
    return [count("*").alias("articles"), *label_counts]
