"""Parsing raw tweet objects into typed columns.

Parsing is Spark's JSON reader (``from_json``) with a declared schema. A field
of the wrong JSON type becomes null on its own; the rest of the record is
kept. A record counts as well-formed only when its text is one syntactically
valid JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields read from each tweet object. ``retweet_count`` is read as text so that a
# JSON integer and a string of digits are both accepted; variants keep the JSON
# type, which tells a name from a number. ``end`` belongs to the closing element
# that ``parsed_record`` adds.
TWEET_SCHEMA = (
    "array<struct<id: bigint, created_at: string, text: string, retweeted: boolean, retweet_count: string, "
    "user: struct<screen_name: variant, followers_count: bigint, statuses_count: bigint>, "
    "entities: struct<hashtags: array<variant>>, end: bigint>>"
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

TWEET_COLUMNS = [
    "tweet_id", "created_at", "text", "retweeted", "retweet_count",
    "screen_name", "followers_count", "statuses_count", "hashtags",
]


def parsed_record(json: str | Column) -> Column:
    """The elements read from a text: for one JSON object, its tweet struct and a closing element.

    The JSON reader stops after the first complete value. So the text is read
    as the first of two array elements, the second holding the text's hash: only
    a text that is exactly one value leaves both in their places.
    """
    j = F.col(json) if isinstance(json, str) else json
    framed = F.concat(F.lit("["), j, F.lit(',{"end":'), F.xxhash64(j).cast("string"), F.lit("}]"))
    return F.from_json(framed, TWEET_SCHEMA, STRICT_JSON)


def is_one_object(json: str | Column, elements: Column) -> Column:
    """True when ``parsed_record`` found one object and the closing element behind it."""
    j = F.col(json) if isinstance(json, str) else json
    whole = (F.size(elements) == 2) & (F.get(elements, F.lit(1))["end"] == F.xxhash64(j))
    return F.coalesce(whole & F.get(elements, F.lit(0)).isNotNull(), F.lit(False))


def tweet_columns(p: Column) -> list[Column]:
    """Typed tweet columns from a parsed struct."""
    count_text = p["retweet_count"]
    name = p["user"]["screen_name"]
    tags = F.transform(p["entities"]["hashtags"], lambda h: F.try_variant_get(h, "$.text", "string"))
    return [
        p["id"].alias("tweet_id"),
        p["created_at"].alias("created_at"),
        p["text"].alias("text"),
        p["retweeted"].alias("retweeted"),
        F.when(count_text.rlike(r"^-?[0-9]+\z"), count_text.try_cast("bigint")).alias("retweet_count"),
        F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string")).alias("screen_name"),
        p["user"]["followers_count"].alias("followers_count"),
        p["user"]["statuses_count"].alias("statuses_count"),
        F.coalesce(tags, F.array().cast("array<string>")).alias("hashtags"),
    ]


def with_parsed(records: DataFrame, json: str = "json") -> DataFrame:
    """Adds ``_p`` (parsed struct) and ``_ok`` (well-formed flag) to raw records."""
    # The parse is produced by a one-element explode: a filter on its fields
    # cannot be pushed below a generator, so the optimizer never copies the
    # parse into the filter and each record is parsed once.
    parsed = records.select("*", F.explode(F.array(parsed_record(json))).alias("_e"))
    return parsed.withColumn("_ok", is_one_object(json, F.col("_e"))).withColumn("_p", F.get("_e", F.lit(0))).drop("_e")


def tweet_fields(records: DataFrame, json: str = "json", keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """One typed row per well-formed record; malformed records are skipped."""
    p = with_parsed(records, json)
    return p.where(F.col("_ok")).select(*keep, *tweet_columns(F.col("_p")))


def malformed_records(records: DataFrame, json: str = "json", keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """The records whose text is not one valid JSON object, exactly as given."""
    return with_parsed(records, json).where(~F.col("_ok")).select(*keep, json)


def created_day(created_at: str | Column = "created_at") -> Column:
    """The UTC date of a time like ``Mon Jan 05 15:43:33 +0000 2026``; null for other texts and impossible times."""
    c = F.col(created_at) if isinstance(created_at, str) else created_at
    form = r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4})\z"
    second = F.unix_seconds(F.try_to_timestamp(F.nullif(F.regexp_extract(c, form, 1), F.lit("")), F.lit("MMM dd HH:mm:ss Z yyyy")))
    return F.date_from_unix_date(F.floor(second / 86400).cast("int"))


def tweet_weight(retweeted: str = "retweeted", retweet_count: str = "retweet_count") -> Column:
    """Popularity added by each hashtag use: 1, less the retweet count of a retweeted post."""
    flag = F.coalesce(F.col(retweeted), F.lit(False))
    return F.lit(1) - F.when(flag, F.coalesce(F.col(retweet_count), F.lit(0))).otherwise(F.lit(0))
