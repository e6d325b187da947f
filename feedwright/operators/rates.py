"""Exchange-rate histories from stored rate responses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BODY_SCHEMA = T.StructType(
    [
        T.StructField("rates", T.MapType(T.StringType(), T.MapType(T.StringType(), T.DoubleType()))),
        T.StructField("base", T.StringType()),
        T.StructField("start_at", T.StringType()),
        T.StructField("end_at", T.StringType()),
    ]
)
OK_STATUS = 200


def flatten_rates(responses: DataFrame, start: dt.date, end: dt.date, symbols: list[str]) -> DataFrame:
    """One row per (response, date, currency) for successful responses.

    A body that does not parse as JSON gives no rows; a present currency
    with a null rate gives a row with a null rate.
    """
    ok = responses.filter(F.col("status_code") == OK_STATUS).select(
        "response_id",
        F.col("base").alias("column_base"),
        F.try_parse_json("body").alias("_v"),
        "body",
    )
    parsed = ok.filter(F.col("_v").isNotNull()).select(
        "response_id", "column_base", F.from_json("body", BODY_SCHEMA).alias("b")
    )
    days = parsed.select(
        "response_id",
        F.coalesce(F.col("b.base"), F.col("column_base")).alias("base"),
        F.explode("b.rates").alias("day", "rates"),
    ).withColumn("rate_date", F.try_to_date(F.col("day"), "yyyy-MM-dd"))
    days = days.filter(F.col("rate_date").between(F.lit(start), F.lit(end)))
    wanted = F.array(*[F.lit(s) for s in symbols])
    per_currency = days.select(
        "response_id", "rate_date", "base",
        F.explode(F.map_filter("rates", lambda k, v: F.array_contains(wanted, k))).alias("currency", "rate"),
    )
    return per_currency.select("response_id", "rate_date", "currency", "base", F.col("rate").cast("double"))


def daily_rates(quotes: DataFrame) -> DataFrame:
    """One rate for each calendar day of a currency pair, from its first quoted day to its last.

    ``quotes`` holds base, currency, rate_date, rate, requested_at and response_id; rows without a base or
    rate quote nothing.  The response requested last decides a day, and a day without a quote keeps the
    rate of the latest quoted one before it.
    """
    quoted = quotes.filter(F.col("base").isNotNull() & F.col("rate").isNotNull())
    newest = F.max_by("rate", F.struct("requested_at", "response_id"))
    days = quoted.groupBy("base", "currency", F.col("rate_date").alias("quoted_on")).agg(newest.alias("rate"))
    # The window holds a pair's quoted days, at most one row a day.
    following = F.lead("quoted_on").over(Window.partitionBy("base", "currency").orderBy("quoted_on"))
    last = F.coalesce(F.date_sub(following, 1), F.col("quoted_on"))
    return days.withColumn("_last", last).withColumn("rate_date", F.explode(F.sequence("quoted_on", "_last"))).select(
        "base", "currency", "rate_date", "rate", "quoted_on")
