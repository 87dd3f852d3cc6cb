"""Quality rules combined by estimated accuracy instead of all-must-pass filtering.

Each rule looks at whole-text statistics and votes good, votes bad or abstains.
Nobody says how far to trust a rule: expectation-maximisation estimates, from
how the rules agree over the whole corpus, how often each votes either way on
good and on bad texts, and every text is kept by its posterior probability of
being good. Most bad texts have one defect and look sound to the other rules, so
every kind of defect is a hidden class of its own: with a single bad class, the
most common defect would take it over and the others would count as good. Documents with the same votes are alike to the model, so it is
fitted on the counts of vote patterns, at most ``3 ** len(RULES)`` rows. All of
it is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import checkpoint_root
from kiln.sources.tables import read_table

WHITE = r"[ \t-\r]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8

#: For each rule: when it votes bad and when it votes good, over the statistics of a text.
RULES: dict[str, tuple[str, str]] = {
    "length": ("n_words < 20", "n_words >= 50"),
    "word_length": ("word_chars > 9 * n_words", "word_chars BETWEEN 3 * n_words AND 7 * n_words"),
    "symbols": ("10 * n_symbols > n_words", "50 * n_symbols <= n_words"),
    "repeated_lines": ("3 * n_dup_lines > n_lines", "10 * n_dup_lines <= n_lines"),
    "repeated_words": ("10 * n_repeat_words > 3 * n_words", "10 * n_repeat_words <= n_words"),
    "variety": ("8 * n_distinct < n_words", "3 * n_distinct >= n_words"),
}
#: Rules by the kind of defect they look for. Rules of one kind tend to agree.
DEFECTS = (("length",), ("word_length",), ("symbols",), ("repeated_lines", "repeated_words", "variety"))
PRIOR_GOOD = 0.85
#: Usual shares of bad votes, abstentions and good votes, on texts without and with the rule's kind of defect.
USUAL_GOOD, USUAL_BAD = (0.01, 0.09, 0.9), (0.8, 0.1, 0.1)
ROUNDS = 40


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeat_words(words: Column) -> Column:
    """How many words lie in a window of eight that occurs at least twice."""
    size = WINDOW_WORDS

    def count(windows: Column) -> Column:
        tagged = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            same = lambda j, k: F.get(rows, j)["h"] == F.get(rows, k)["h"]
            twice = F.filter(rows, lambda r, j: F.coalesce(same(j, j - 1), F.lit(False)) | F.coalesce(same(j, j + 1), F.lit(False)))
            places = F.array_sort(F.transform(twice, lambda r: r["i"]))
            start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-size).alias("last"))
            step = lambda acc, i: F.struct((acc["n"] + F.least(i - acc["last"], F.lit(size))).alias("n"), i.alias("last"))
            return F.aggregate(places, start, step, lambda acc: acc["n"])

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("bigint")).otherwise(_let(tagged, repeated))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = _let(hashes, lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - (size - 1)), lambda i: F.xxhash64(F.slice(h, i, size))))
    return F.when(F.size(words) <= size, F.lit(0).cast("bigint")).otherwise(_let(windows, count))


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text, the input of the rules."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.filter(F.split(text, WHITE + "+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.aggregate(w, F.lit(0).cast("bigint"), lambda n, x: n + F.length(x)).alias("word_chars"),
            F.size(F.array_distinct(w)).cast("bigint").alias("n_distinct"),
            _repeat_words(w).alias("n_repeat_words"),
        )

    def line_counts(rows: Column) -> Column:
        return F.struct(F.size(rows).cast("bigint").alias("n_lines"), (F.size(rows) - F.size(F.array_distinct(rows))).cast("bigint").alias("n_dup_lines"))

    found = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.inline(F.array(_let(words, counts))), _let(lines, line_counts).alias("l"), F.regexp_count(text, F.lit(SYMBOLS)).cast("bigint").alias("n_symbols")
    )
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "l.n_dup_lines", "n_repeat_words", "l.n_lines", "n_distinct")


def votes() -> Column:
    """One vote per rule: -1 bad, 1 good, 0 abstains."""
    return F.array(*[F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for bad, good in RULES.values()])


def _classes(pattern: Column, model: Column) -> Column:
    """Probabilities that a text with these votes is good or has each kind of defect, under the model's vote rates."""
    names = list(RULES)
    ratios = F.zip_with(pattern, model["rates"], lambda v, r: F.get(r["bad"], v + 1) / F.get(r["good"], v + 1))

    def weights(ratio: Column) -> Column:
        defects = [reduce(mul, [F.get(ratio, F.lit(names.index(rule))) for rule in kind], F.get(model["shares"], F.lit(k))) for k, kind in enumerate(DEFECTS, 1)]
        return F.array(F.get(model["shares"], F.lit(0)), *defects)

    return _even(_let(ratios, weights))


def _even(counts: Column) -> Column:
    """``counts`` divided by their sum."""
    return _let(counts, lambda c: _let(F.aggregate(c, F.lit(0.0), lambda s, x: s + x), lambda total: F.transform(c, lambda x: x / total)))


def vote_model(patterns: DataFrame) -> DataFrame:
    """Estimates the shares of good texts and of each defect, and each rule's vote rates, from ``votes, n`` rows; one row ``model``.

    The first guess trusts every rule alike. It also counts as much as all
    documents together in every later estimate, so a rare defect keeps its class.
    """
    usual = lambda shares: F.array(*map(F.lit, shares))
    share_bad = (1 - PRIOR_GOOD) / len(DEFECTS)
    shares = usual([PRIOR_GOOD] + [share_bad] * len(DEFECTS))
    kinds = F.array(*[F.lit(next(k for k, kind in enumerate(DEFECTS, 1) if rule in kind)) for rule in RULES])
    first = F.struct(shares.alias("shares"), F.array_repeat(F.struct(usual(USUAL_GOOD).alias("good"), usual(USUAL_BAD).alias("bad")), len(RULES)).alias("rates"))
    table = patterns.agg(F.collect_list(F.struct("votes", F.col("n").cast("double").alias("n"))).alias("rows"))

    def improve(model: Column, rows: Column) -> Column:
        judged = F.transform(rows, lambda r: F.struct(r["votes"].alias("votes"), F.transform(_classes(r["votes"], model), lambda p: p * r["n"]).alias("parts"), r["n"].alias("n")))

        def fit(js: Column) -> Column:
            add = lambda part: F.aggregate(js, F.lit(0.0), lambda s, r: s + part(r))

            def estimate(total: Column) -> Column:
                def rates(kind: Column, i: Column) -> Column:
                    bad = lambda r: F.get(r["parts"], kind)
                    share = lambda part, before, weight: _even(F.array(*[weight * before[v + 1] + add(lambda r: F.when(F.get(r["votes"], i) == v, part(r)).otherwise(0.0)) for v in (-1, 0, 1)]))
                    return F.struct(share(lambda r: r["n"] - bad(r), USUAL_GOOD, total).alias("good"), share(bad, USUAL_BAD, total * share_bad).alias("bad"))

                found = F.transform(shares, lambda before, k: total * before + add(lambda r: F.get(r["parts"], k)))
                return F.struct(_even(found).alias("shares"), F.transform(kinds, rates).alias("rates"))

            return _let(1 + add(lambda r: r["n"]), estimate)

        return _let(judged, fit)

    return table.select(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), first, lambda model, _: improve(model, F.col("rows"))).alias("model"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_from: float = 0.5) -> DataFrame:
    """Statistics, votes and verdict of every text.

    Adds ``quality``, the posterior probability of being good, ``base_failed``
    (under 20 words, or more than 30 % of words in repeated windows) and
    ``kept``: not ``base_failed`` and a quality of at least ``keep_from``. Null
    and empty texts have no words and fail. Other columns of ``docs`` are
    ignored; repeated rows stay; an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    facts = text_statistics(docs, id_col, text_col).withColumn("votes", votes()).checkpoint()
    patterns = facts.groupBy("votes").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per combination of votes.
    quality = patterns.crossJoin(F.broadcast(vote_model(patterns))).select("votes", F.get(_classes(F.col("votes"), F.col("model")), F.lit(0)).alias("quality"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return facts.join(F.broadcast(quality), "votes").withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics and the verdict for every document."""
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return judge(read_table(spark, tables_dir, "documents")).select(*names)
