import json

import pytest

from kiln.functions import tweets as tw
from kiln.operators import social as ops
from kiln.plans import social as plan
from tests.oracle import assert_matches_sql, assert_rows_equal

CASES = [
    (plan.tweet_fields, plan.TWEET_FIELDS_SQL),
    (plan.malformed_tweet_records, plan.MALFORMED_TWEET_RECORDS_SQL),
    (plan.hashtag_occurrences, plan.HASHTAG_OCCURRENCES_SQL),
    (plan.hashtag_scores, plan.HASHTAG_SCORES_SQL),
    (plan.top_hashtags, plan.TOP_HASHTAGS_SQL),
    (plan.user_followers, plan.USER_FOLLOWERS_SQL),
    (plan.most_followed_users, plan.MOST_FOLLOWED_USERS_SQL),
    (plan.user_statuses, plan.USER_STATUSES_SQL),
    (plan.top_hashtag_by_user, plan.TOP_HASHTAG_BY_USER_SQL),
    (plan.prolific_user_hashtags, plan.PROLIFIC_USER_HASHTAGS_SQL),
    (plan.distinct_tweets, plan.DISTINCT_TWEETS_SQL),
    (plan.hashtag_reach, plan.HASHTAG_REACH_SQL),
    (plan.hashtag_cooccurrence, plan.HASHTAG_COOCCURRENCE_SQL),
    (plan.hashtag_trend_by_day, plan.HASHTAG_TREND_BY_DAY_SQL),
    (plan.trending_hashtags, plan.TRENDING_HASHTAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


def _record(tid, user, followers, statuses, tags, retweeted, count):
    return json.dumps({
        "id": tid, "text": "post", "retweeted": retweeted, "retweet_count": count,
        "user": {"screen_name": user, "followers_count": followers, "statuses_count": statuses},
        "entities": {"hashtags": [{"text": t} for t in tags]},
    })


@pytest.fixture()
def hand_tweets(spark):
    # Made-up tweets; one count is a JSON string and one record is deliberately truncated.
    rows = [
        (1, _record(1, "u1", 10, 100, ["a", "B"], False, 9)),
        (2, _record(2, "u1", 12, 101, ["a"], True, "3")),
        (3, _record(3, "u2", 50, 7, [], False, 0)),
        (4, '{"id": 4, "text": "trunc'),
    ]
    return tw.tweet_fields(spark.createDataFrame(rows, "record_id bigint, json string"))


def test_hand_worked_tweets(hand_tweets):
    assert hand_tweets.count() == 3
    assert_rows_equal(ops.hashtag_scores(hand_tweets).collect(), [("a", -1), ("B", 1)])
    assert_rows_equal(ops.user_followers(hand_tweets).collect(), [("u1", 10), ("u2", 50)])
    assert_rows_equal(ops.user_statuses(hand_tweets).collect(), [("u1", 101), ("u2", 7)])
    assert_rows_equal(ops.prolific_user_hashtags(hand_tweets).collect(), [("u1", 101, "a"), ("u2", 7, "")])


def test_field_types(spark):
    # Made-up records exercising each type rule.
    rows = [
        (1, '{"id": 1, "retweeted": "true", "retweet_count": "100+", "user": {"screen_name": "x", "followers_count": "5"}}'),
        (2, '{"id": 2, "retweeted": false, "retweet_count": 7.5, "user": "nobody"}'),
        (3, '[{"id": 3}]'),
        (4, ''),
        (5, '{"id": 5} trailing'),
    ]
    out = {r.record_id: r for r in tw.tweet_fields(spark.createDataFrame(rows, "record_id bigint, json string")).collect()}
    assert set(out) == {1, 2}
    assert out[1].retweeted is None and out[1].retweet_count is None and out[1].followers_count is None
    assert out[1].screen_name == "x" and out[1].hashtags == []
    assert out[2].retweeted is False and out[2].retweet_count is None and out[2].screen_name is None


def test_frequent_hashtags_bounds(spark, sf_dir):
    scores = plan.hashtag_occurrences(spark, sf_dir).groupBy("hashtag").count().collect()
    total = sum(r["count"] for r in scores)
    got = {r.hashtag: r.n_estimate for r in plan.frequent_hashtags(spark, sf_dir).collect()}
    for r in scores:
        if r["count"] >= 0.001 * total:
            assert r.hashtag in got
        if r["count"] < 0.0005 * total:
            assert r.hashtag not in got
        if r.hashtag in got:
            assert abs(got[r.hashtag] - r["count"]) <= 0.0005 * total


def test_only_one_whole_json_object_is_a_record(spark):
    # Made-up texts, most of them deliberately malformed.
    good = ['{"id":5}', ' {"id":7} ', '{"id":"x"}', '{}']
    bad = ['{"id":5}}', '{"id":5}{"id":6}', "{'id':5}", '{"id":9} x {"a":1}', '{"id":5}] {}', '{"id":5},{"id":6}', '{"id":5},"a":{}', '{"id":NaN}', "", "5", "null"]
    records = spark.createDataFrame(list(enumerate(good + bad)), "record_id int, json string")
    assert sorted(r.record_id for r in tw.tweet_fields(records).collect()) == list(range(len(good)))
    assert sorted(r.json for r in tw.malformed_records(records).collect()) == sorted(bad)


def test_fields_of_another_type_are_null_on_their_own(spark):
    # Made-up record with wrong types.
    text = '{"id": 1, "retweet_count": "5\\n", "user": {"screen_name": 42, "followers_count": 3}, "entities": {"hashtags": [{"text": "a"}, 7, {"text": "b"}]}}'
    row = tw.tweet_fields(spark.createDataFrame([(1, text)], "record_id int, json string")).first()
    assert (row.retweet_count, row.screen_name, row.followers_count, row.hashtags) == (None, None, 3, ["a", None, "b"])


def test_suggestions_follow_what_similar_users_like(spark):
    """Invented users of one of four circles, each with its own hashtags, who all also use some popular ones."""
    import random

    rng = random.Random(6)
    held, rows = {}, []
    for user in range(200):
        own = rng.sample([f"c{user % 4}t{i}" for i in range(12)], 6)
        held[f"u{user}"] = own.pop()
        rows.append((f"u{user}", own + rng.sample([f"everyone{i}" for i in range(15)], 7) + own[:1] + [None]))
    rows += [(None, ["c0t1"]), ("silent", [])]
    tweets = spark.createDataFrame(rows, "screen_name string, hashtags array<string>")
    got = ops.hashtag_suggestions(tweets).collect()
    used = {(u, t) for u, tags in rows for t in tags}
    assert not used & {(r.screen_name, r.hashtag) for r in got}
    assert {(r.screen_name, r.place) for r in got} == {(u, p) for u in held for p in range(1, 11)}
    reach = {}
    for _, t in {p for p in used if p[0] and p[1]}:
        reach[t] = reach.get(t, 0) + 1
    popular = lambda u: sorted((t for t in reach if (u, t) not in used), key=lambda t: (-reach[t], t))[:10]
    hits = sum(held[r.screen_name] == r.hashtag for r in got)
    assert hits > 1.5 * sum(t in popular(u) for u, t in held.items()) and hits > 150


def test_suggestions_are_as_good_as_the_most_popular_hashtags(spark, sf_dir):
    """The given users pick hashtags independently of each other, so nothing can do better there."""
    uses = plan.hashtag_occurrences(spark, sf_dir).select("record_id", "hashtag").join(plan.tweet_fields(spark, sf_dir).select("record_id", "screen_name"), "record_id")
    tags = {}
    for user, tag in sorted({(r.screen_name, r.hashtag) for r in uses.collect() if r.screen_name}):
        tags.setdefault(user, []).append(tag)
    held = {u: t[len(u) % len(t)] for u, t in tags.items() if len(t) > 2}
    kept = {u: [x for x in t if x != held.get(u)] for u, t in tags.items()}
    got = ops.hashtag_suggestions(spark.createDataFrame(list(kept.items()), "screen_name string, hashtags array<string>")).collect()
    reach = {}
    for t in (x for t in kept.values() for x in t):
        reach[t] = reach.get(t, 0) + 1
    popular = lambda u: sorted((t for t in reach if t not in kept[u]), key=lambda t: (-reach[t], t))[:10]
    assert sum(held.get(r.screen_name) == r.hashtag for r in got) >= 0.9 * sum(t in popular(u) for u, t in held.items())


def test_prolific_users_need_one_scan_and_one_parse(spark, sf_dir, capsys):
    plan.prolific_user_hashtags(spark, sf_dir).explain("formatted")
    text = capsys.readouterr().out.split("== Initial Plan ==")[-1]
    assert text.count("\nLocation:") == 1 and text.count("from_json(") == 1


def test_days_are_those_of_utc(spark):
    times = ["Mon Jan 05 23:43:33 -0200 2026", "Mon Jan 05 00:43:33 +0100 2026", "Fri Feb 30 10:00:00 +0000 2026", "2026-01-05", None, "Mon Jan 05 15:43:33 +0000 2026"]
    days = spark.createDataFrame([(t,) for t in times], "created_at string").select(tw.created_day().cast("string")).collect()
    assert [d[0] for d in days] == ["2026-01-06", "2026-01-04", None, None, None, "2026-01-05"]
