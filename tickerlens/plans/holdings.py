"""Positions and market quotes: latest quotes, revaluation, exposure and lot audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.config import DEFAULT_DAYS
from tickerlens.operators.dedup import with_total_marker
from tickerlens.operators.portfolio import (
    assistant_rules,
    keep_largest_lot,
    latest_quotes as latest_of,
    normalize_positions,
    with_actions,
)
from tickerlens.plans.stages import portfolio_signals, positions_load, ticker_intelligence
from tickerlens.sources.tables import read_table


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest quote per ticker by quote time (late arrivals count by quote time) and its day change."""
    return latest_of(read_table(spark, data_dir, "price_quotes"))


def positions_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loaded position beside its latest market quote (null when there is none)."""
    pos = positions_load(spark, data_dir).where(F.col("Ticker").isNotNull())
    quotes = latest_quotes(spark, data_dir).select("Ticker", "Quote_Price", "Previous_Close", "quoted_at")
    return pos.join(quotes, "Ticker", "left").select(
        "Ticker", "Current_Shares", "Average_Cost", "Current_Price", "Quote_Price", "Previous_Close", "quoted_at"
    )


def portfolio_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owned positions revalued at the latest quote."""
    p = positions_with_quotes(spark, data_dir).where(F.col("Current_Shares") > 0)
    q, c, h = F.col("Quote_Price"), F.col("Average_Cost"), F.col("Current_Shares")
    return p.select(
        "Ticker",
        "Current_Shares",
        (h * q).alias("Market_Value"),
        (h * (q - c)).alias("Unrealized_Profit"),
        F.when(c != 0, F.try_divide(q - c, c)).alias("Unrealized_Return"),
        (h * (q - F.col("Previous_Close"))).alias("Day_Change_Value"),
        F.col("quoted_at").isNotNull().alias("Has_Quote"),
    )


def holdings_without_news(spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS) -> DataFrame:
    """Owned positions whose ticker has no intelligence row in the window."""
    pos = positions_load(spark, data_dir).where(F.col("Ticker").isNotNull() & (F.col("Current_Shares") > 0))
    intel = ticker_intelligence(spark, data_dir, as_of, days).select("Ticker")
    return pos.join(intel, "Ticker", "left_anti").select("Ticker", "Current_Shares", "Market_Value")


def position_lot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers with several position rows, with the lot that loading keeps."""
    rows = normalize_positions(read_table(spark, data_dir, "positions")).where(F.col("Ticker").isNotNull())
    order = F.struct(F.col("Current_Shares"), F.negative(F.col("line_id")))
    return (
        rows.groupBy("Ticker")
        .agg(
            F.count(F.lit(1)).alias("Lot_Rows"),
            F.count_distinct("account_id").alias("Accounts"),
            F.sum("Current_Shares").alias("Total_Shares"),
            F.max_by(F.struct("Current_Shares", "line_id"), order).alias("_kept"),
        )
        .where(F.col("Lot_Rows") >= 2)
        .select(
            "Ticker",
            "Lot_Rows",
            "Accounts",
            "Total_Shares",
            F.col("_kept.Current_Shares").alias("Kept_Shares"),
            F.col("_kept.line_id").alias("Kept_Line_Id"),
        )
    )


def portfolio_signals_by_account(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS
) -> DataFrame:
    """Signals and advice for every account's own holdings (one position per account and ticker)."""
    pos = keep_largest_lot(normalize_positions(read_table(spark, data_dir, "positions")), ["account_id", "Ticker"])
    rules = assistant_rules(ticker_intelligence(spark, data_dir, as_of, days)).select(
        "Ticker", "Assistant_Signal", "Assistant_Risk_Level"
    )
    joined = with_actions(pos.join(rules, "Ticker", "inner"))
    return joined.select(
        "account_id",
        "Ticker",
        "Currently_Owned",
        "Position_Status",
        "Assistant_Signal",
        "Assistant_Risk_Level",
        "Action_Code",
        "Market_Value",
        "Unrealized_Profit",
    )


def portfolio_exposure_by_signal(
    spark: SparkSession, data_dir: str, as_of=None, days: int | None = DEFAULT_DAYS
) -> DataFrame:
    """Owned value and profit per (signal, risk), plus a grand total row, in one grouping-sets pass."""
    owned = portfolio_signals(spark, data_dir, as_of, days).where(F.col("Currently_Owned") == "Yes")
    values = owned.select("Assistant_Signal", "Assistant_Risk_Level", "Market_Value", "Unrealized_Profit")
    agg = with_total_marker(values).groupingSets(
        [["Assistant_Signal", "Assistant_Risk_Level"], []], "Assistant_Signal", "Assistant_Risk_Level"
    ).agg(
        F.grouping_id().alias("_g"),
        F.count("is_row").alias("Positions"),
        F.sum("Market_Value").alias("Market_Value"),
        F.sum("Unrealized_Profit").alias("Unrealized_Profit"),
    )
    total = F.max(F.when(F.col("_g") != 0, F.col("Market_Value"))).over(Window.partitionBy())
    share = F.when(total != 0, F.try_divide(F.col("Market_Value"), total) * 100)
    return agg.where("_g <> 0 OR Positions > 0").select(
        "Assistant_Signal", "Assistant_Risk_Level", "Positions", "Market_Value", "Unrealized_Profit", share.alias("Value_Share")
    )
