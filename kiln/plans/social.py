"""Tweet jobs over ``tweet_records`` (record_id, json): parsing, hashtag and user reports.

The ``*_job`` functions read tweet dumps framed as concatenated pretty-printed
JSON arrays and write tab-separated results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiln.functions import tweets as tw
from kiln.operators import social as ops
from kiln.sources.framed_json import read_framed_objects
from kiln.sources.tables import read_table
from kiln.sources.text import write_delimited


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tweet_records")


def _tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tw.tweet_fields(_records(spark, tables_dir))


def tweet_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed columns of every well-formed tweet record."""
    return _tweets(spark, tables_dir)


def malformed_tweet_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that are not one valid JSON object, kept verbatim for inspection."""
    return tw.malformed_records(_records(spark, tables_dir))


def hashtag_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag use of every well-formed record."""
    return ops.hashtag_occurrences(_tweets(spark, tables_dir))


def hashtag_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag popularity net of retweets."""
    return ops.hashtag_scores(_tweets(spark, tables_dir))


def top_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most popular hashtags net of retweets."""
    return ops.top_hashtags(_tweets(spark, tables_dir), k)


def user_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's follower count on their earliest tweet."""
    return ops.user_followers(_tweets(spark, tables_dir))


def most_followed_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k users with the most followers as first seen."""
    return ops.most_followed_users(_tweets(spark, tables_dir), k)


def user_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's status count on their latest tweet."""
    return ops.user_statuses(_tweets(spark, tables_dir))


def top_hashtag_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's most used hashtag."""
    return ops.top_hashtag_by_user(_tweets(spark, tables_dir))


def prolific_user_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The favourite hashtag of the k users with the highest status counts."""
    return ops.prolific_user_hashtags(_tweets(spark, tables_dir), k)


def distinct_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies and first record of every tweet id."""
    return ops.distinct_tweets(_tweets(spark, tables_dir))


def hashtag_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses and distinct users of every hashtag."""
    return ops.hashtag_reach(_tweets(spark, tables_dir))


def hashtag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records in which two different hashtags appear together."""
    return ops.hashtag_cooccurrence(_tweets(spark, tables_dir))


def frequent_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags with at least a 0.1% share of all uses."""
    return ops.frequent_hashtags(_tweets(spark, tables_dir))


def hashtag_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k hashtags that each user most likely would use but has not yet."""
    return ops.hashtag_suggestions(_tweets(spark, tables_dir), k)


def hashtag_trend_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses of each hashtag per day of posting."""
    return ops.hashtag_trend_by_day(_tweets(spark, tables_dir))


def trending_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k hashtags that broke out on each day."""
    return ops.trending_hashtags(_tweets(spark, tables_dir), k)


# ---------------------------------------------------------------- framed-dump jobs


def read_framed_tweets(spark: SparkSession, path: str) -> DataFrame:
    """Typed tweets from files of concatenated pretty-printed JSON arrays; malformed objects skipped."""
    return tw.tweet_fields(read_framed_objects(spark, path), keep=())


def top_hashtags_job(spark: SparkSession, dump_path: str, out_path: str, k: int = 10, overwrite: bool = False) -> None:
    """Writes the top-k hashtags of a framed tweet dump as tab-separated text."""
    write_delimited(ops.top_hashtags(read_framed_tweets(spark, dump_path), k), out_path, parts=1, overwrite=overwrite)


def most_followed_users_job(spark: SparkSession, dump_path: str, out_path: str, k: int = 10, overwrite: bool = False) -> None:
    """Writes the k most followed users of a framed tweet dump as tab-separated text."""
    write_delimited(ops.most_followed_users(read_framed_tweets(spark, dump_path), k), out_path, parts=1, overwrite=overwrite)


def prolific_user_hashtags_job(spark: SparkSession, dump_path: str, out_path: str, k: int = 10, overwrite: bool = False) -> None:
    """Writes the favourite hashtag of the k most prolific users of a framed dump."""
    write_delimited(ops.prolific_user_hashtags(read_framed_tweets(spark, dump_path), k), out_path, parts=1, overwrite=overwrite)


def quarantine_job(spark: SparkSession, records_path: str, parsed_out: str, malformed_out: str, overwrite: bool = False) -> None:
    """Splits a table of raw records into parsed tweets and quarantined malformed records."""
    records = spark.read.parquet(records_path)
    mode = "overwrite" if overwrite else "errorifexists"
    parsed = tw.with_parsed(records).persist()
    try:
        parsed.where("_ok").select("record_id", *tw.tweet_columns(parsed["_p"])).write.mode(mode).parquet(parsed_out)
        parsed.where("NOT _ok").select("record_id", "json").write.mode(mode).parquet(malformed_out)
    finally:
        parsed.unpersist()


# ---------------------------------------------------------------- reference SQL

TWEET_FIELDS_SQL = """
WITH r AS (
  SELECT record_id, json::JSON AS j FROM tweet_records
  WHERE CASE WHEN json_valid(json) THEN json_type(json::JSON) = 'OBJECT' ELSE false END
)
SELECT record_id,
  CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS tweet_id,
  json_extract_string(j, '$.created_at') AS created_at,
  json_extract_string(j, '$.text') AS text,
  CASE WHEN json_type(j, '$.retweeted') = 'BOOLEAN' THEN CAST(json_extract_string(j, '$.retweeted') AS BOOLEAN) END AS retweeted,
  CASE WHEN json_type(j, '$.retweet_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.retweet_count') AS BIGINT)
       WHEN json_type(j, '$.retweet_count') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.retweet_count'), '-?[0-9]+')
       THEN TRY_CAST(json_extract_string(j, '$.retweet_count') AS BIGINT) END AS retweet_count,
  CASE WHEN json_type(j, '$.user') = 'OBJECT' THEN json_extract_string(j, '$.user.screen_name') END AS screen_name,
  CASE WHEN json_type(j, '$.user.followers_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.user.followers_count') AS BIGINT) END AS followers_count,
  CASE WHEN json_type(j, '$.user.statuses_count') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.user.statuses_count') AS BIGINT) END AS statuses_count,
  CASE WHEN json_type(j, '$.entities.hashtags') = 'ARRAY' THEN json_extract_string(j, '$.entities.hashtags[*].text') ELSE []::VARCHAR[] END AS hashtags
FROM r
"""

MALFORMED_TWEET_RECORDS_SQL = """
SELECT record_id, json FROM tweet_records
WHERE NOT CASE WHEN json_valid(json) THEN json_type(json::JSON) = 'OBJECT' ELSE false END
"""

HASHTAG_OCCURRENCES_SQL = f"""
SELECT record_id, CAST(generate_subscripts(hashtags, 1) - 1 AS INT) AS pos, unnest(hashtags) AS hashtag FROM ({TWEET_FIELDS_SQL})
"""

_USES = f"SELECT *, unnest(hashtags) AS hashtag FROM ({TWEET_FIELDS_SQL})"

HASHTAG_SCORES_SQL = f"""
SELECT hashtag, CAST(sum(1 - CASE WHEN coalesce(retweeted, false) THEN coalesce(retweet_count, 0) ELSE 0 END) AS BIGINT) AS score
FROM ({_USES}) GROUP BY hashtag
"""

TOP_HASHTAGS_SQL = f"SELECT hashtag, score FROM ({HASHTAG_SCORES_SQL}) ORDER BY score DESC, hashtag LIMIT 10"

USER_FOLLOWERS_SQL = f"""
SELECT screen_name, max(followers_count) AS followers_count FROM (
  SELECT *, min(tweet_id) OVER (PARTITION BY screen_name) AS first_id FROM ({TWEET_FIELDS_SQL})
  WHERE screen_name IS NOT NULL AND tweet_id IS NOT NULL)
WHERE tweet_id = first_id GROUP BY screen_name
"""

MOST_FOLLOWED_USERS_SQL = f"""
SELECT screen_name, followers_count FROM ({USER_FOLLOWERS_SQL}) WHERE followers_count IS NOT NULL
ORDER BY followers_count DESC, screen_name LIMIT 10
"""

USER_STATUSES_SQL = f"""
SELECT screen_name, max(statuses_count) AS statuses_count FROM (
  SELECT *, max(tweet_id) OVER (PARTITION BY screen_name) AS last_id FROM ({TWEET_FIELDS_SQL})
  WHERE screen_name IS NOT NULL AND tweet_id IS NOT NULL)
WHERE tweet_id = last_id GROUP BY screen_name
"""

TOP_HASHTAG_BY_USER_SQL = f"""
SELECT screen_name, hashtag, n FROM (
  SELECT screen_name, hashtag, n, row_number() OVER (PARTITION BY screen_name ORDER BY n DESC, hashtag) AS r
  FROM (SELECT screen_name, hashtag, count(*) AS n FROM ({_USES}) WHERE screen_name IS NOT NULL GROUP BY ALL))
WHERE r = 1
"""

PROLIFIC_USER_HASHTAGS_SQL = f"""
SELECT u.screen_name, u.statuses_count, coalesce(t.hashtag, '') AS hashtag
FROM (SELECT * FROM ({USER_STATUSES_SQL}) WHERE statuses_count IS NOT NULL ORDER BY statuses_count DESC, screen_name LIMIT 10) u
LEFT JOIN ({TOP_HASHTAG_BY_USER_SQL}) t USING (screen_name)
"""

DISTINCT_TWEETS_SQL = f"""
SELECT tweet_id, count(*) AS copies, min(record_id) AS first_record_id FROM ({TWEET_FIELDS_SQL})
WHERE tweet_id IS NOT NULL GROUP BY tweet_id
"""

HASHTAG_REACH_SQL = f"""
SELECT hashtag, count(*) AS occurrences, count(DISTINCT screen_name) AS users FROM ({_USES}) GROUP BY hashtag
"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH t AS (SELECT record_id, unnest(list_distinct(hashtags)) AS tag FROM ({TWEET_FIELDS_SQL}))
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n FROM t a JOIN t b ON a.record_id = b.record_id AND a.tag < b.tag
GROUP BY 1, 2
"""

HASHTAG_TREND_BY_DAY_SQL = f"""
SELECT CAST(timezone('UTC', try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')) AS DATE) AS day, hashtag, count(*) AS uses
FROM ({_USES}) WHERE try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') IS NOT NULL GROUP BY 1, 2
"""

TRENDING_HASHTAGS_SQL = f"""
WITH trend AS ({HASHTAG_TREND_BY_DAY_SQL}), risen AS (
    SELECT a.day, a.hashtag, a.uses, CAST(coalesce(sum(b.uses), 0) AS BIGINT) AS before
    FROM trend a LEFT JOIN trend b ON a.hashtag = b.hashtag AND b.day BETWEEN a.day - 7 AND a.day - 1
    WHERE a.hashtag IS NOT NULL AND a.day >= (SELECT min(day) FROM trend) + 7 GROUP BY ALL
), ranked AS (
    SELECT *, 7 * (uses + 1) / (before + 7) AS rise FROM risen
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY rise DESC, hashtag) AS INT) AS place, hashtag, uses, before, rise
FROM ranked QUALIFY place <= 10
"""
