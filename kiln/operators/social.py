"""Hashtag and user operators over parsed tweets (the columns of ``tweet_fields``).

Per-user "first" and "last" values are aggregates over an explicit order
column (the tweet id), never shuffle order. Hashtag counts explode the tag
array and aggregate with a map-side partial step, so a viral tag or a very
active account does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions.tweets import created_day, tweet_weight
from kiln.operators.graph import members_together
from kiln.operators.ranking import best_per_group, top_k, top_n_per_group


def hashtag_occurrences(tweets: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """One row per hashtag use with its 0-based position in the tweet's list."""
    return tweets.select(*keep, F.posexplode("hashtags").alias("pos", "hashtag"))


def hashtag_scores(tweets: DataFrame) -> DataFrame:
    """Per hashtag: uses, less the retweet counts of retweeted posts (may be negative)."""
    uses = tweets.select(tweet_weight().alias("w"), F.explode("hashtags").alias("hashtag"))
    return uses.groupBy("hashtag").agg(F.sum("w").cast("bigint").alias("score"))


def top_hashtags(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The k hashtags with the highest score."""
    return top_k(hashtag_scores(tweets), k, "score", "hashtag")


def user_followers(tweets: DataFrame, order_by: str = "tweet_id") -> DataFrame:
    """Each user's follower count on their earliest tweet (largest non-null value on a tied id)."""
    first = F.min(
        F.struct(
            F.col(order_by).alias("o"),
            F.col("followers_count").isNull().alias("missing"),
            (-F.col("followers_count")).alias("neg"),
        )
    )
    users = tweets.where(F.col("screen_name").isNotNull() & F.col(order_by).isNotNull())
    return users.groupBy("screen_name").agg(first.alias("f")).select("screen_name", (-F.col("f.neg")).alias("followers_count"))


def user_statuses(tweets: DataFrame, order_by: str = "tweet_id") -> DataFrame:
    """Each user's profile status count on their latest tweet (largest non-null value on a tied id)."""
    last = F.max(
        F.struct(
            F.col(order_by).alias("o"),
            F.col("statuses_count").isNotNull().alias("present"),
            F.col("statuses_count").alias("v"),
        )
    )
    users = tweets.where(F.col("screen_name").isNotNull() & F.col(order_by).isNotNull())
    return users.groupBy("screen_name").agg(last.alias("l")).select("screen_name", F.col("l.v").alias("statuses_count"))


def most_followed_users(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most followers as first seen."""
    return top_k(user_followers(tweets).where(F.col("followers_count").isNotNull()), k, "followers_count", "screen_name")


def user_hashtag_counts(tweets: DataFrame) -> DataFrame:
    """Uses of each hashtag by each named user."""
    uses = tweets.where(F.col("screen_name").isNotNull()).select("screen_name", F.explode("hashtags").alias("hashtag"))
    return uses.groupBy("screen_name", "hashtag").agg(F.count(F.lit(1)).alias("n"))


def top_hashtag_by_user(tweets: DataFrame) -> DataFrame:
    """Each user's most used hashtag; ties go to the smallest tag."""
    return best_per_group(user_hashtag_counts(tweets), "screen_name", "n", "hashtag").select("screen_name", "hashtag", "n")


def prolific_user_hashtags(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The favourite hashtag of the k users with the highest status counts ('' if none).

    Each tweet is read once: its uses are counted per user and hashtag, and the newest
    profile is carried along. Tweets without hashtags give a row that counts as no use.
    """
    status = F.struct(F.col("tweet_id").alias("o"), F.col("statuses_count").isNotNull().alias("present"), F.col("statuses_count").alias("v"))
    named = tweets.where(F.col("screen_name").isNotNull()).select("screen_name", F.when(F.col("tweet_id").isNotNull(), status).alias("status"), F.posexplode_outer("hashtags").alias("pos", "hashtag"))
    per_tag = named.groupBy("screen_name", "hashtag").agg(F.max("status").alias("status"), F.count("pos").alias("n"))
    favourite = F.min(F.when(F.col("n") > 0, F.struct((-F.col("n")).alias("m"), "hashtag"))).alias("best")
    users = per_tag.groupBy("screen_name").agg(F.max("status").alias("status"), favourite)
    known = users.select("screen_name", F.col("status.v").alias("statuses_count"), F.coalesce("best.hashtag", F.lit("")).alias("hashtag"))
    return top_k(known.where(F.col("statuses_count").isNotNull()), k, "statuses_count", "screen_name")


def distinct_tweets(tweets: DataFrame) -> DataFrame:
    """One row per tweet id: its number of records and the first record id."""
    return (
        tweets.where(F.col("tweet_id").isNotNull())
        .groupBy("tweet_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("record_id").alias("first_record_id"))
    )


def hashtag_reach(tweets: DataFrame) -> DataFrame:
    """Per hashtag: uses and distinct users."""
    uses = tweets.select("screen_name", F.explode("hashtags").alias("hashtag"))
    return uses.groupBy("hashtag").agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("screen_name").alias("users"))


def hashtag_pairs(tags) -> "F.Column":
    """Array of (tag_a, tag_b) structs for every pair of distinct tags of one tweet, tag_a < tag_b."""
    d = F.array_sort(F.filter(F.array_distinct(tags), lambda t: t.isNotNull()))
    return F.flatten(
        F.transform(
            d,
            lambda a, i: F.transform(F.slice(d, i + 2, F.size(d)), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))),
        )
    )


def hashtag_cooccurrence(tweets: DataFrame) -> DataFrame:
    """Records in which each unordered pair of different hashtags appears together.

    Pairs are formed inside one tweet's own tag list (a few tags), never
    across tweets, and then counted with a partial aggregate.
    """
    pairs = tweets.select(F.explode(hashtag_pairs(F.col("hashtags"))).alias("p"))
    return pairs.groupBy(F.col("p.tag_a").alias("tag_a"), F.col("p.tag_b").alias("tag_b")).agg(F.count(F.lit(1)).alias("n"))


def frequent_hashtags(tweets: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Hashtags whose share of all uses is at least ``support``, with their counts.

    Counts are exact (a partial aggregate per tag) and the total is a scalar
    subquery. The cut is halfway between ``support - error`` and ``support``,
    so every tag at or above ``support`` is kept and every tag below
    ``support - error`` is left out.
    """
    uses = tweets.select(F.explode("hashtags").alias("hashtag"))
    per_tag = uses.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n"))
    total = uses.agg(F.count(F.lit(1)).alias("t")).scalar()
    cut = F.lit(support - error / 2) * total
    return per_tag.where(F.col("n") >= cut).select("hashtag", F.col("n").cast("double").alias("n_estimate"))


def hashtag_suggestions(tweets: DataFrame, k: int = 10, neighbors: int = 50, popular: int = 50, certainty: float = 3.0) -> DataFrame:
    """For each named user, the k hashtags they have not used that they most likely would: screen_name, place, hashtag, score.

    Two hashtags belong together when they share more users than chance would give, by
    more than ``certainty`` standard deviations of such a count (one is added to the
    variance, since a few shared users of two rare hashtags prove little). A hashtag's score is the share of users
    who use it, raised by how much it belongs to what the user uses already. So users of
    unconnected hashtags are shown the most popular ones. Each hashtag recommends its
    ``neighbors`` closest ones, and everyone may be shown the ``popular`` ones.
    """
    uses = tweets.where(F.col("screen_name").isNotNull()).select("screen_name", F.explode("hashtags").alias("hashtag")).where(F.col("hashtag").isNotNull()).distinct()
    users = uses.select("screen_name").distinct()
    total = users.agg(F.count(F.lit(1)).cast("double")).scalar()
    reach = uses.groupBy("hashtag").agg(F.count(F.lit(1)).alias("reach"))

    pairs = members_together(uses, "screen_name", "hashtag").where(F.col("shared") > 1)
    of = lambda c: reach.select(F.col("hashtag").alias(c), F.col("reach").alias(f"reach_{c}"))
    chance = F.col("reach_a") * F.col("reach_b") / total
    close = pairs.join(of("a"), "a").join(of("b"), "b").withColumn("chance", chance).where(F.col("shared") - F.col("chance") > certainty * F.sqrt(F.col("chance") + 1))
    lift = (F.col("shared") / F.col("chance")).alias("lift")
    both = F.inline(F.array(F.struct(F.col("a").alias("hashtag"), F.col("b").alias("other"), lift), F.struct(F.col("b").alias("hashtag"), F.col("a").alias("other"), lift)))
    closest = top_n_per_group(close.select(both), "hashtag", neighbors, "lift", "other").drop("rank")

    near = uses.join(closest, "hashtag").select("screen_name", F.col("other").alias("hashtag"), "lift")
    best_known = top_k(reach, popular, "reach", "hashtag").agg(F.collect_list("hashtag")).scalar()
    known = users.select("screen_name", F.explode(best_known).alias("hashtag"), F.lit(0.0).alias("lift"))
    options = near.unionByName(known).groupBy("screen_name", "hashtag").agg(F.sum("lift").alias("lift")).join(uses, ["screen_name", "hashtag"], "left_anti")
    scored = options.join(reach, "hashtag").withColumn("score", F.col("reach") / total * (1 + F.col("lift")))
    return top_n_per_group(scored, "screen_name", k, "score", "hashtag", "place").select("screen_name", "place", "hashtag", "score")


def hashtag_trend_by_day(tweets: DataFrame) -> DataFrame:
    """Uses of each hashtag per UTC day of the tweet's own time, however late it arrived; tweets without a valid time are left out."""
    uses = tweets.select(created_day().alias("day"), F.explode("hashtags").alias("hashtag"))
    return uses.where(F.col("day").isNotNull()).groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("uses"))


def trending_hashtags(tweets: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """For each day, the ``k`` hashtags whose use rose most over the daily average of the ``days`` before.

    ``rise`` compares both raised by 1, so a rare hashtag's first uses don't top
    the list. The first days of the input have too few before them and give no rows.
    """
    trend = hashtag_trend_by_day(tweets).where(F.col("hashtag").isNotNull())
    week = Window.partitionBy("hashtag").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    rise = days * (F.col("uses") + 1) / (F.col("before") + days)
    risen = trend.withColumn("before", F.coalesce(F.sum("uses").over(week), F.lit(0))).withColumn("rise", rise)
    # One row: the first day of all.
    start = tweets.where(F.exists("hashtags", lambda h: h.isNotNull())).agg(F.min(created_day()).alias("start"))
    full = risen.crossJoin(F.broadcast(start)).where(F.col("day") >= F.date_add("start", days))
    return top_n_per_group(full, "day", k, "rise", "hashtag", "place").select("day", "place", "hashtag", "uses", "before", "rise")
