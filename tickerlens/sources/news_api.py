"""Fetch company news from an HTTP news service with a Python data source, one request per ticker.

The source is registered as ``spark.read.format("news_api")``. Its partitions
split the requested tickers into at most ``max_partitions`` groups, so the number
of concurrent requests is capped however large the cluster is. Each reply is
landed as it was received (status and raw body), the shape of the landed reply
table that ``sources.responses`` decodes; nothing is parsed on the fetch path.

The API key is read on the executor from the environment variable named by the
``key_env`` option (default ``TICKERLENS_NEWS_API_KEY``), so it never appears in
a plan, an option or a log line.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
import os
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

log = logging.getLogger(__name__)

REPLY_SCHEMA = (
    "call_id bigint, Ticker string, Watch_Pos bigint, date_from date, date_to date, "
    "requested_at timestamp, status int, body string"
)
DEFAULT_KEY_ENV = "TICKERLENS_NEWS_API_KEY"

# transport(ticker, date_from, date_to, options) -> (status, body)
Transport = Callable[[str, str, str, dict], tuple[int, str | None]]


def http_transport(ticker: str, date_from: str, date_to: str, options: dict) -> tuple[int, str | None]:
    """GET ``base_url`` with symbol, from, to and token query parameters.

    A non-2xx reply is returned with its status; network errors and timeouts raise,
    so the task fails and Spark retries it.
    """
    base = options["base_url"]
    token = os.environ.get(options.get("key_env", DEFAULT_KEY_ENV), "")
    query = urllib.parse.urlencode({"symbol": ticker, "from": date_from, "to": date_to, "token": token})
    request = urllib.request.Request(f"{base}?{query}", headers={"Accept": "application/json"})
    timeout = float(options.get("timeout", "30"))
    try:
        with urllib.request.urlopen(request, timeout=timeout) as reply:
            return reply.status, reply.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace") if err.fp else None




class TickerGroup(InputPartition):
    def __init__(self, index: int, tickers: list[tuple[str, int]]):
        super().__init__(index)
        self.tickers = tickers


class NewsApiReader(DataSourceReader):
    """Reads one partition of tickers per task; the transport travels with the reader to executors."""

    def __init__(self, options: dict, transport: Transport = http_transport):
        self.options = dict(options)
        self.transport = transport
        self.tickers = json.loads(self.options["tickers"])
        self.date_from = self.options["date_from"]
        self.date_to = self.options["date_to"]
        self.max_partitions = int(self.options.get("max_partitions", "8"))

    def partitions(self) -> list[InputPartition]:
        groups = max(1, min(self.max_partitions, len(self.tickers)))
        buckets: list[list[tuple[str, int]]] = [[] for _ in range(groups)]
        for i, item in enumerate(self.tickers):
            buckets[i % groups].append((item[0], int(item[1])))
        return [TickerGroup(i, b) for i, b in enumerate(buckets)]

    def read(self, partition: TickerGroup) -> Iterator[tuple]:
        transport = self.transport
        d_from = _dt.date.fromisoformat(self.date_from)
        d_to = _dt.date.fromisoformat(self.date_to)
        base_id = int(self.options.get("call_id_base", "0"))
        for ticker, pos in partition.tickers:
            requested = _dt.datetime.now(_dt.timezone.utc)
            status, body = transport(ticker, self.date_from, self.date_to, self.options)
            if status != 200:
                log.warning("news reply for %s: status %s", ticker, status)
            yield (base_id + pos, ticker, pos, d_from, d_to, requested, int(status), body)


class NewsApiDataSource(DataSource):
    """``spark.read.format("news_api")`` with options tickers (JSON [[ticker, pos], ...]), date_from, date_to."""

    @classmethod
    def name(cls) -> str:
        return "news_api"

    def schema(self) -> str:
        return REPLY_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return NewsApiReader(self.options)


def source_with_transport(transport: Transport) -> type[NewsApiDataSource]:
    """A news_api source class whose readers use ``transport`` instead of HTTP."""

    class NewsApiWithTransport(NewsApiDataSource):
        def reader(self, schema) -> DataSourceReader:
            return NewsApiReader(self.options, transport)

    return NewsApiWithTransport


def fetch_company_news(
    spark: SparkSession,
    watchlist: DataFrame,
    as_of=None,
    days: int = 7,
    transport: Transport | None = None,
    max_partitions: int = 8,
    **options: str,
) -> DataFrame:
    """Replies for every watchlist ticker over the dates date(as_of)-days .. date(as_of).

    ``transport`` replaces HTTP (for landed files, another service or tests).
    The watchlist is a fixed lookup table; its tickers become the source's partitions. ``call_id`` is the run date's
    ordinal times 1e6 plus the watch-list position, so a re-run of the same day
    yields the same ids.
    """
    from tickerlens.config import parse_as_of

    day = parse_as_of(as_of).date()
    rows = watchlist.select("Ticker", "Watch_Pos").orderBy("Watch_Pos").collect()
    spark.dataSource.register(NewsApiDataSource if transport is None else source_with_transport(transport))
    reader = (
        spark.read.format("news_api")
        .option("tickers", json.dumps([[r.Ticker, r.Watch_Pos] for r in rows]))
        .option("date_from", (day - _dt.timedelta(days=days)).isoformat())
        .option("date_to", day.isoformat())
        .option("max_partitions", str(max_partitions))
        .option("call_id_base", str(day.toordinal() * 1_000_000))
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def land_replies(replies: DataFrame, folder: str) -> None:
    """Append fetched replies to the landed reply folder, partitioned by request date."""
    replies.withColumn("fetch_date", F.col("date_to")).write.mode("append").partitionBy("fetch_date").parquet(folder)
