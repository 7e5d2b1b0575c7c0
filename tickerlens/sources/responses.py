"""Decode landed news API replies into feed rows, with a quarantine for unusable replies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens import schemas

log = logging.getLogger(__name__)

REPLY_BODY = T.ArrayType(schemas.API_ARTICLE)

ARTICLE_FIELDS = tuple(f.name for f in schemas.API_ARTICLE.fields)


def body_checks(body: str = "body") -> dict:
    """Columns describing a reply body: is it an array, an array of objects, its length."""
    length = F.json_array_length(F.col(body))
    parsed = F.from_json(F.col(body), REPLY_BODY)
    # Parsers stop at the end of the array; inside brackets and braces, text after it is an error.
    alone = F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1
    alone = alone & (F.size(F.json_object_keys(F.concat(F.lit('{"body":'), F.col(body), F.lit("}")))) == 1)
    is_array = length.isNotNull() & F.coalesce(alone, F.lit(False))
    objects = is_array & parsed.isNotNull() & F.forall(parsed, lambda e: e.isNotNull())
    return {"length": length, "parsed": parsed, "is_array": is_array, "objects": objects}


def classify_replies(responses: DataFrame) -> DataFrame:
    """Add ``_parsed`` (the decoded array) and ``_reason`` (null for a usable reply)."""
    c = body_checks()
    reason = (
        F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(F.col("body").isNull(), F.lit("null body"))
        .when(~c["objects"], F.lit("body is not a JSON array of objects"))
    )
    return responses.select("*", c["parsed"].alias("_parsed"), reason.alias("_reason"))


def decode_replies(responses: DataFrame, carry: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split replies into decoded article rows and a quarantine of unusable replies.

    Each element of a usable reply (status 200, body a JSON array of objects)
    becomes one row with the reply's call_id and requested Ticker and its 0-based
    position as Item_Pos. Absent keys and JSON nulls give nulls; extra keys are
    ignored. ``carry`` names more of the reply's columns to keep. The quarantine holds
    call_id, status and a reason.
    """
    classified = classify_replies(responses)
    usable = classified.where(F.col("_reason").isNull())
    rows = usable.select("call_id", "Ticker", *carry, F.posexplode("_parsed").alias("Item_Pos", "a")).select(
        "call_id", "Ticker", *carry, F.col("Item_Pos").cast("bigint").alias("Item_Pos"), *[F.col(f"a.{f}").alias(f) for f in ARTICLE_FIELDS]
    )
    quarantine = classified.where(F.col("_reason").isNotNull()).select("call_id", "status", F.col("_reason").alias("reason"))
    return rows, quarantine


def status_warnings(quarantine: DataFrame) -> dict[int, int]:
    """Quarantined reply count per status, logged as warnings."""
    counts = {r["status"]: r["count"] for r in quarantine.groupBy("status").count().collect()}
    for status, n in sorted(counts.items(), key=lambda kv: (kv[0] is None, kv[0])):
        log.warning("%d replies with status %s set aside", n, status)
    return counts


def land_decoded(responses: DataFrame, feed_dir: str, quarantine_dir: str) -> dict[int, int]:
    """Write decoded rows to ``feed_dir`` and the quarantine to ``quarantine_dir`` (full replacement)."""
    rows, quarantine = decode_replies(responses)
    rows.write.mode("overwrite").parquet(feed_dir)
    quarantine.write.mode("overwrite").parquet(quarantine_dir)
    spark = responses.sparkSession
    return status_warnings(spark.read.parquet(quarantine_dir))


def replies_to_feed(responses: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Feed rows from landed replies: decoded articles tagged with the requested ticker's watch position.

    Each usable reply's articles keep their reply position as Item_Pos; the call
    becomes fetch_id, its request time fetched_at and its end date run_date, so
    first-seen deduplication orders them by run date, watch position, reply
    position and call. Duplicates stay. A ticker missing from the watchlist sorts
    after every listed one within a run date.
    """
    rows, _ = decode_replies(responses, carry=("date_to", "requested_at"))
    feed = rows.join(watchlist.select("Ticker", "Watch_Pos"), "Ticker", "left")
    return feed.select(
        *[c for c in ARTICLE_FIELDS],
        "Ticker",
        F.coalesce(F.col("Watch_Pos"), F.lit(2**62)).alias("Watch_Pos"),
        "Item_Pos",
        F.col("call_id").alias("fetch_id"),
        F.col("date_to").alias("run_date"),
        F.col("requested_at").alias("fetched_at"),
    )
