"""Ticker prices a week ahead, forecast from what was known a week before.

Every quote is a case: what was known seven days earlier should foretell its price. All
that was known lies on one timeline for each ticker, which is cut into days. Within a day
running totals are taken quote by quote; whole days before it count through one row for
each ticker and day. So no task ever holds all quotes or articles of a busy ticker.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.config import parse_date
from tickerlens.functions.numeric import exact_mean, fixed_point, mean_from_fixed
from tickerlens.operators.dedup import last_per_key
from tickerlens.plans.prices import priced_quotes
from tickerlens.plans.stages import news_sentiment
from tickerlens.plans.stored import table_folder
from tickerlens.sources.tables import overwrite_table

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = "2025-10-31"
AHEAD_DAYS = 7
DAY = 86_400_000_000  # microseconds
#: Past prices are averaged over so many days before the forecast is made; None stands for all days.
SPANS = {"week": 7, "month": 30, "ever": None}
FEATURES = ("constant", "close", *SPANS, "news")
#: Logarithms of price ratios beyond this count as this much, so that a wrong quote cannot spoil the model.
MOST_CHANGE = 1.0
RIDGE = 1e-6


def known_before(quotes: DataFrame, articles: DataFrame) -> DataFrame:
    """Every quote with what was known AHEAD_DAYS earlier: last price and its close, mean prices, and News_Score.

    ``quotes`` is (Ticker, quoted_at, received_at, quote_id, price, close), ``articles``
    (Ticker, Published_At, Sentiment_Score). Quotes without an earlier price are left out.
    """
    at, no_quote = F.unix_micros("quoted_at"), F.lit(None)
    distinct = last_per_key(quotes, ["Ticker", "quoted_at"], ["received_at", "quote_id"], keep=["price", "close"])
    prices = distinct.select("Ticker", at.alias("at"), F.lit(0).alias("kind"), F.struct("price", "close").alias("quote"))
    news = articles.select("Ticker", F.unix_micros("Published_At").alias("at"), F.lit(2).alias("kind"), fixed_point("Sentiment_Score").alias("score"))
    # Between the two kinds in order: a case sees quotes of its very moment, but no articles of it.
    weeks = F.explode(F.array(F.lit(1), F.lit(2))).alias("weeks")
    cases = quotes.select("quote_id", "Ticker", "quoted_at", "price", weeks)
    cases = cases.select("*", (at - F.col("weeks") * AHEAD_DAYS * DAY).alias("at"), F.lit(1).alias("kind")).withColumn("case", F.struct("quote_id", "quoted_at", "price", "weeks"))
    rows = prices.unionByName(news, allowMissingColumns=True).unionByName(cases.select("Ticker", "at", "kind", "case"), allowMissingColumns=True)
    rows = rows.withColumn("day", F.floor(F.col("at") / DAY))

    so_far = Window.partitionBy("Ticker", "day").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    today = rows.select(
        "Ticker",
        "day",
        "case",
        F.last("quote", ignorenulls=True).over(so_far).alias("quote_today"),
        F.sum("score").over(so_far).alias("score_today"),
        F.count("score").over(so_far).alias("articles_today"),
    ).where("case IS NOT NULL")

    days = rows.groupBy("Ticker", "day").agg(
        F.max_by("quote", F.when(F.isnotnull("quote"), F.col("at"))).alias("quote"),
        F.sum(fixed_point(F.ln("quote.price"))).alias("logs"),
        F.count("quote").alias("quotes"),
        F.sum("score").alias("score"),
        F.count("score").alias("articles"),
    )
    ticker = Window.partitionBy("Ticker").orderBy("day")
    before = ticker.rangeBetween(Window.unboundedPreceding, -1)

    def mean_log(span: int | None) -> Column:
        window = before if span is None else ticker.rangeBetween(-span, -1)
        return mean_from_fixed(F.sum("logs").over(window), F.sum("quotes").over(window))

    earlier = days.select(
        "Ticker",
        "day",
        F.last("quote", ignorenulls=True).over(before).alias("quote_before"),
        F.sum("score").over(before).alias("score_before"),
        F.sum("articles").over(before).alias("articles_before"),
        *[mean_log(span).alias(name) for name, span in SPANS.items()],
    )
    both = today.join(earlier, ["Ticker", "day"]).withColumn("last", F.coalesce("quote_today", "quote_before"))
    sign = F.when(F.col("case.weeks") == 1, 1).otherwise(-1)  # the week's articles: those up to its end, less those up to its start

    def total(name: str) -> Column:
        return F.sum(sign * (F.coalesce(f"{name}_today", F.lit(0)) + F.coalesce(f"{name}_before", F.lit(0))))

    newest = F.col("case.weeks") == 1
    known = both.groupBy("case.quote_id", "Ticker", "case.quoted_at", F.col("case.price").alias("Quote_Price")).agg(
        F.max(F.when(newest, F.col("last"))).alias("last"),
        *[F.max(F.when(newest, F.col(name))).alias(name) for name in SPANS],
        mean_from_fixed(total("score"), total("articles")).alias("News_Score"),
    )
    return known.where("last IS NOT NULL").select(*known.columns[:4], F.col("last.price").alias("Last_Price"), "last.close", *SPANS, "News_Score")


def _bounded(x: Column) -> Column:
    return F.greatest(F.least(x, F.lit(MOST_CHANGE)), F.lit(-MOST_CHANGE))


def _features() -> dict[str, Column]:
    """What the forecast adds up: each past price against the last one, as a logarithm, and the news. Unknown values are 0."""
    last = F.ln("Last_Price")
    close = F.when(F.col("close") > 0, F.ln("close") - last)
    values = {"constant": F.lit(1.0), "close": close, **{name: F.col(name) - last for name in SPANS}, "news": F.col("News_Score")}
    return {name: _bounded(F.coalesce(x, F.lit(0.0))) for name, x in values.items()}


def fit(known: DataFrame) -> dict[str, float]:
    """Weights of the features by least squares. Means of products are exact, so they don't depend on the rows' order."""
    rows = known.select(*[x.alias(name) for name, x in _features().items()], _bounded(F.ln("Quote_Price") - F.ln("Last_Price")).alias("y"))
    pairs = [(a, b) for i, a in enumerate(FEATURES) for b in (*FEATURES[i:], "y")]
    means = dict(zip(pairs, rows.agg(*[exact_mean(F.col(a) * F.col(b)).alias(f"{a}_{b}") for a, b in pairs]).first()))
    if means["constant", "constant"] is None:
        return dict.fromkeys(FEATURES, 0.0)
    products = np.array([[means.get((a, b), means.get((b, a))) for b in FEATURES] for a in FEATURES])
    weights = np.linalg.solve(products + RIDGE * np.eye(len(FEATURES)), [means[a, "y"] for a in FEATURES])
    return {name: round(float(w), 9) for name, w in zip(FEATURES, weights)}


def price_forecast_weekly(spark: SparkSession, data_dir: str, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Forecasts for all quotes after ``cutoff``, by a model that learns from the quotes up to it.

    The model, the forecasts and a report of their error beside that of the last price
    are stored. Every forecast uses only what was known a week before its quote.
    """
    cutoff = parse_date(cutoff)
    articles = news_sentiment(spark, data_dir, days=None).select("Ticker", "Published_At", "Sentiment_Score")
    known = known_before(priced_quotes(spark, data_dir), articles)

    def folder(name: str) -> str:
        return table_folder(spark, data_dir, name, cutoff)

    overwrite_table(known, folder("price_cases"), name="price_cases")
    known = spark.read.schema(known.schema).parquet(folder("price_cases"))
    learnt = F.to_date("quoted_at") <= F.lit(cutoff)
    weights = fit(known.where(learnt))
    model = spark.createDataFrame(list(weights.items()), "Feature string, Weight double")
    overwrite_table(model, folder("price_forecast_model"), name="price_forecast_model")

    change = sum(weights[name] * x for name, x in _features().items())
    forecasts = known.where(~learnt).select(
        "quote_id", "Ticker", "quoted_at", "Quote_Price", "Last_Price", "News_Score", (F.col("Last_Price") * F.exp(change)).alias("Forecast_Price")
    )
    errors = {name: F.avg(F.abs(F.ln(F.col(name) / F.col("Quote_Price")))) for name in ("Forecast_Price", "Last_Price")}
    report = forecasts.agg(F.count("*").alias("Quotes"), *[e.alias(f"{name}_Error") for name, e in errors.items()])
    overwrite_table(report, folder("price_forecast_report"), name="price_forecast_report")
    log.info("forecast errors: %s", spark.read.parquet(folder("price_forecast_report")).first().asDict())
    return forecasts
