"""Document quality as perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model (Chen and Goodman, 1999)
of character 5-grams, so new words need no special case. One pass over the
corpus yields every distinct n-gram with its count in trusted texts. Joins on
histories and suffixes, sharded by n-gram, turn the counts of all orders into
one probability per n-gram. A second pass adds up each document's log
probabilities, a bounded shard of the table at a time. A document is kept
unless its perplexity exceeds what nearly all trusted documents of its
language have.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from kiln.llm.char_grams import BITS, characters, grams, portions, slices
from kiln.session import checkpoint_root, scratch_path
from kiln.sources.tables import read_table

ORDER = 5
START = " " * (ORDER - 1)
#: N-grams whose probabilities are sent to the tasks at once.
SHARD_GRAMS = 4_000_000
#: Characters that a Python worker looks at together: each takes some hundred bytes of memory then.
CHARS_AT_ONCE = 1 << 19
#: Distinct n-grams that a task collects before it hands them on.
MERGED_GRAMS = 1_000_000
#: Rows of labels up to which they are copied to every task instead of shuffling the texts.
SMALL_LABELS = 2_000_000
#: A language's threshold is this quantile over its held-out trusted documents, times a margin for what they don't show.
QUANTILE, MARGIN = 0.99, 1.25
#: Characters of average text that every document is taken to have besides its own, which steadies short ones.
STEADY_CHARS = 100


def gram_counts(docs: DataFrame) -> DataFrame:
    """Every distinct n-gram of ``text`` with its count ``n`` in rows where ``trusted`` holds, 0 if in none."""

    def merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        code, where = np.unique(np.concatenate(codes), return_inverse=True)
        return code, np.bincount(where, np.concatenate(counts)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts merge as they come, so that a task holds no more than the distinct n-grams of its texts, in portions.
        code, count, codes, counts, waiting = np.empty(0, np.int64), np.empty(0, np.int64), [], [], 0
        for batch in slices(batches):
            texts, trusted = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), bool)
            for part in portions(texts, CHARS_AT_ONCE):
                found, text = grams(*characters(texts[part], START), ORDER)
                for flag in (True, False):
                    distinct, n = np.unique(found[trusted[part][text] == flag], return_counts=True)
                    codes.append(distinct)
                    counts.append(n if flag else np.zeros(len(n), np.int64))
                    waiting += len(n)
                if waiting > MERGED_GRAMS:
                    code, count = merged([code, *codes], [count, *counts])
                    codes, counts, waiting = [], [], 0
                    if len(code) > MERGED_GRAMS:
                        yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(count)], names=["gram", "n"])
                        code, count = np.empty(0, np.int64), np.empty(0, np.int64)
        code, count = merged([code, *codes], [count, *counts])
        if len(code):
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(count)], names=["gram", "n"])
        # The worker lives on for other tasks, which need the memory.
        pa.default_memory_pool().release_unused()

    return docs.select("text", "trusted").mapInArrow(run, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> DataFrame:
    """One row with the discounts for n-grams seen once, twice and more often."""
    seen = lambda k: F.count_if(F.col("n") == k).cast("double")
    c = counts.agg(*[seen(k).alias(f"n{k}") for k in (1, 2, 3, 4)])
    y = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
    cut = lambda k: F.coalesce(F.greatest(F.lit(0.1), F.least(F.lit(k - 0.1), k - (k + 1) * y * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}")))), F.lit(0.5))
    return c.select(*[cut(k).alias(f"d{k}") for k in (1, 2, 3)])


def gram_probabilities(counts: DataFrame) -> DataFrame:
    """Natural log probability ``logp`` of the last character of every n-gram in ``counts``, given those before it."""
    checkpoint_root(counts.sparkSession)
    orders = {ORDER: counts}
    for m in range(ORDER - 1, 0, -1):
        # Lower orders count the distinct characters seen before an n-gram, not its occurrences.
        suffix = F.col("gram").bitwiseAND(F.lit((1 << (BITS * m)) - 1).cast("bigint"))
        orders[m] = orders[m + 1].groupBy(suffix.alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")).checkpoint()
    lower = None
    for m in range(1, ORDER + 1):
        rows = orders[m].crossJoin(F.broadcast(_discounts(orders[m])))
        rows = rows.withColumn("cut", F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3")))
        rows = rows.withColumn("history", F.shiftright("gram", BITS))
        spread = rows.groupBy("history").agg(F.sum("n").alias("total"), F.sum("cut").alias("left"))
        rows = rows.join(spread, "history")
        if lower is None:
            rows = rows.withColumn("p_lower", F.lit(1.0 / (1 << BITS)))
        else:
            suffix = F.col("gram").bitwiseAND(F.lit((1 << (BITS * (m - 1))) - 1).cast("bigint"))
            rows = rows.withColumn("suffix", suffix).join(lower, "suffix")
        p = F.when(F.col("total") > 0, (F.col("n") - F.col("cut") + F.col("left") * F.col("p_lower")) / F.col("total")).otherwise(F.col("p_lower"))
        lower = rows.select(F.col("gram").alias("suffix"), p.alias("p_lower"))
    return lower.select(F.col("suffix").alias("gram"), F.ln("p_lower").alias("logp"))


class GramTable:
    """Looks up many n-grams at once: open addressing over two flat arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.float32)
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values, slot = keys[~placed], values[~placed], (slot[~placed] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, 0 for those not in the table."""
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.values[slot], np.float32(0))
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != -1))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


def log_likelihoods(docs: DataFrame, probabilities: DataFrame, shard_grams: int = SHARD_GRAMS) -> DataFrame:
    """``docs`` with each text's length ``chars`` and summed log probability ``logp`` in place of ``text``. Every row is scored by itself, whatever its columns hold."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    probabilities = probabilities.checkpoint()
    shards = max(1, -(-probabilities.count() // shard_grams))
    others = [c for c in docs.columns if c != "text"]
    if shards > 1:
        # The shards' sums meet by a row's number, which must be the same in every pass.
        path = scratch_path(spark, "numbered-texts")
        docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
        docs = spark.read.parquet(path)
    docs = docs.select("text", *[c for c in docs.columns if c != "text"])
    schema = StructType([*docs.schema.fields[1:], StructField("chars", LongType()), StructField("logp", DoubleType())])

    def scored(shard: int) -> DataFrame:
        # One shard holds about shard_grams pairs of numbers.
        part = probabilities.where(F.pmod(F.xxhash64("gram"), F.lit(shards)) == shard).toArrow()
        table = spark.sparkContext.broadcast(GramTable(part["gram"].to_numpy(), part["logp"].to_numpy()))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                texts, total, size = batch.column(0).to_pylist(), np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
                for part in portions(texts, CHARS_AT_ONCE):
                    chars, sizes = characters(texts[part], START)
                    code, text = grams(chars, sizes, ORDER)
                    total[part] = np.bincount(text, table.value.get(code), len(sizes))
                    size[part] = sizes - len(START)
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(size), pa.array(total)], names=[*batch.schema.names[1:], "chars", "logp"])

        return docs.mapInArrow(run, schema)

    parts = [scored(k) for k in range(shards)]
    if shards == 1:
        return parts[0]
    return reduce(DataFrame.unionByName, parts).groupBy("_row", *others, "chars").agg(F.sum("logp").alias("logp")).drop("_row")


def judge(docs: DataFrame, labels: DataFrame, quantile: float = QUANTILE, carried: Sequence[str] = ()) -> DataFrame:
    """Perplexity and verdict of every document: ``doc_id, lang, perplexity, threshold, kept``.

    Trusted are the documents whose ``labels`` row has quality 1. The model
    learns from four fifths of them; the others, which it has not seen, set the
    thresholds. The model finds all texts of a language that it never saw
    unlikely, so a language without held-out documents is measured by itself:
    its threshold is as many times the median of its documents as the threshold
    of all held-out ones is of theirs. Nothing is rejected where there are none at all. Null and empty texts have no
    perplexity and are kept: the model says nothing about them. Every row is
    judged by its own text and gives one row, also where its id is null or
    repeated; columns named in ``carried`` come along.
    """
    trusted = labels.where(F.col("quality") == 1).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.lit(True).alias("trusted")).distinct()
    if trusted.count() <= SMALL_LABELS:
        trusted = F.broadcast(trusted)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), "lang", *carried)
    held_out = F.col("trusted") & (F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0)
    marked = rows.join(trusted, "doc_id", "left").withColumn("trusted", F.coalesce(F.col("trusted") & ~held_out, F.lit(False)))
    checkpoint_root(docs.sparkSession)
    # Every order of the model reads the counts, the only step that reads all texts.
    found = log_likelihoods(rows, gram_probabilities(gram_counts(marked).checkpoint()))
    facts = found.join(trusted, "doc_id", "left").withColumn("held_out", held_out).checkpoint()
    usual = facts.agg(F.try_divide(F.sum("logp"), F.sum("chars")).alias("usual"))
    steady = F.exp(-(F.col("logp") + STEADY_CHARS * F.col("usual")) / (F.col("chars") + STEADY_CHARS))
    facts = facts.crossJoin(F.broadcast(usual)).withColumn("perplexity", F.when(F.col("chars") > 0, steady))
    quantiles = lambda value, at: F.percentile_approx(value, F.lit(at), F.lit(10_000))
    held_out = F.when(F.col("held_out"), F.col("perplexity"))
    by_lang = facts.groupBy(F.col("lang").alias("of")).agg(quantiles(held_out, quantile).alias("own"), quantiles(F.col("perplexity"), 0.5).alias("middle"))
    overall = facts.agg(F.try_divide(quantiles(held_out, quantile), quantiles(held_out, 0.5)).alias("times"))
    held = facts.join(by_lang, F.col("lang").eqNullSafe(F.col("of")), "left").crossJoin(F.broadcast(overall))
    threshold = MARGIN * F.coalesce(F.col("own"), F.col("times") * F.col("middle"))
    return held.select("doc_id", "lang", "perplexity", threshold.alias("threshold"), F.coalesce(F.col("perplexity") <= threshold, F.lit(True)).alias("kept"), *carried)


def document_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of every document."""
    return judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
