"""Queries for the portfolio tab, for one or all users. Input comes from ``transforms.portfolio.to_decimal_lots``."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bround, col, lit, struct, try_divide

from tickloom.functions.display import days_text, money_text
from tickloom.operators.ordered import rank_within
from tickloom.operators.skew import salted_join
from tickloom.session import checkpoint
from tickloom.transforms.portfolio import holding_days


def build_holdings_table(lots: DataFrame, as_of: datetime) -> DataFrame:
    """Rank each user's lots by descending cost basis and format the monetary amounts."""
    amount_cols = "quantity", "purchase_price", "cost_basis"
    display_df = lots.select(
        "id", "user_id", "symbol", "asset_type", "purchase_date", *amount_cols
    )
    ranked_df = rank_within(
        display_df.withColumn("negated", -col("cost_basis")),
        ["user_id"],
        ["negated", "id"],
        "place",
    )
    return ranked_df.select(
        "id",
        "user_id",
        col("place").cast("int").alias("place"),
        "symbol",
        "asset_type",
        col("quantity").cast("double").alias("quantity"),
        money_text("purchase_price").alias("purchase_price_text"),
        money_text(bround("cost_basis", 2)).alias("cost_basis_text"),
        "purchase_date",
        holding_days(as_of).alias("holding_days"),
    )


def key_figures(lots: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each user's KPIs: lot count, total cost basis and mean holding period."""
    return lots.groupBy("user_id").agg(
        F.count("*").alias("total_holdings"),
        F.sum("cost_basis").cast("double").alias("total_cost_basis"),
        avg(holding_days(as_of)).alias("avg_holding_days"),
    )


def build_kpi_cards(kpis: DataFrame) -> DataFrame:
    """Add formatted card text to the output of :func:`key_figures`."""
    text_cols = {
        "cost_basis_text": money_text("total_cost_basis"),
        "holding_period_text": days_text("avg_holding_days"),
    }
    return kpis.withColumns(text_cols)


def compute_allocation(lots: DataFrame, group_col: str) -> DataFrame:
    """Compute the lot count, cost basis and share of the user's total cost basis per user and ``group_col``."""
    allocations = lots.groupBy("user_id", group_col).agg(
        F.count("*").alias("lots"), F.sum("cost_basis").alias("cost")
    )
    allocations = checkpoint(allocations)
    user_totals = allocations.groupBy("user_id").agg(
        F.sum("cost").cast("double").alias("total")
    )
    cost = col("cost").cast("double")
    return salted_join(allocations, user_totals, ["user_id"], "inner").select(
        "user_id",
        group_col,
        "lots",
        cost.alias("cost_basis"),
        try_divide(cost, "total").alias("share"),
    )


def build_user_tab(lots: DataFrame, user_id: int | None, as_of: datetime) -> DataFrame:
    """Return one user's :func:`build_holdings_table` rows with KPIs and allocation shares by symbol and asset type.

    The result is empty if the user has no lots.
    """
    user_lots = checkpoint(lots.filter(col("user_id") == lit(user_id)))
    count, total_cost, mean_days = user_lots.agg(
        F.count("*"), F.sum("cost_basis"), avg(holding_days(as_of))
    ).first()
    holdings = build_holdings_table(user_lots, as_of)
    for group_col in ("symbol", "asset_type"):
        # Wrap the join key in a struct so that null asset types still match.
        share = try_divide(
            F.sum("cost_basis").cast("double"), lit(float(total_cost or 0))
        )
        allocations = user_lots.groupBy(struct(group_col).alias("slice")).agg(
            share.alias(f"{group_col}_share")
        )
        holdings = holdings.join(allocations, struct(group_col) == col("slice")).drop(
            "slice"
        )
    kpi_cols = {
        "total_holdings": lit(count).cast("long"),
        "total_cost_text": money_text(bround(lit(total_cost or 0), 2)),
        # Round before formatting to avoid "-0".
        "avg_holding_text": days_text(
            bround(lit(mean_days).cast("double")).cast("long")
        ),
    }
    return holdings.withColumns(kpi_cols)
