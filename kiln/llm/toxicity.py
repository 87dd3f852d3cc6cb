"""Toxicity by a linear classifier over character n-grams.

A feature says whether a text holds an n-gram; it is scaled by the naive Bayes
log-count ratio of the n-gram in toxic and other texts, and logistic regression
weighs the scaled features (Wang and Manning, "Baselines and Bigrams", ACL
2012). The model is fitted in one task on a bounded sample of labelled texts
and scores every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.char_grams import characters, grams, portions
from kiln.sources.tables import read_table

GRAM = 5
SLOT_BITS = 22
#: Labelled texts that the model is fitted on, at most.
SAMPLE_TEXTS = 20_000
#: N-grams in fewer texts, or less telling than this log ratio, carry no weight.
LEAST_TEXTS, LEAST_RATIO = 4, 1.0


def _features(texts: list[str | None], used: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and n-gram slot; with ``used``, only slots marked there."""
    found = []
    for part in portions(texts):
        code, text = grams(*characters(texts[part], " "), GRAM)
        slot = ((code.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        if used is not None:
            hit = used[slot]
            slot, text = slot[hit], text[hit]
        found.append(np.unique(((text + part.start) << SLOT_BITS) | slot))
    pairs = np.concatenate(found) if found else np.empty(0, np.int64)
    return pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)


def fit(texts: list[str | None], toxic: np.ndarray, rounds: int = 300, penalty: float = 1e-3) -> tuple[np.ndarray, np.ndarray, float]:
    """Slots, their weights and the intercept. With one class only, every text gets that class's share.

    The penalty is on absolute weights: it leaves few n-grams with any, so the
    many ordinary ones of a long text don't outweigh a few toxic words.
    """
    text, slot = _features(texts)
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    base = float(np.log(share / (1 - share)))
    yes = np.bincount(slot[toxic[text]], minlength=1 << SLOT_BITS)
    no = np.bincount(slot, minlength=1 << SLOT_BITS) - yes
    ratio = np.log((yes + 0.5) / (toxic.sum() + 1)) - np.log((no + 0.5) / ((~toxic).sum() + 1))
    chosen = np.flatnonzero((yes + no >= LEAST_TEXTS) & (np.abs(ratio) >= LEAST_RATIO))
    if not len(chosen) or toxic.all() or not toxic.any():
        return np.empty(0, np.int64), np.empty(0), base
    number = np.full(1 << SLOT_BITS, -1)
    number[chosen] = np.arange(len(chosen))
    keep = number[slot] >= 0
    text, feature = text[keep], number[slot[keep]]
    scale = ratio[chosen][feature]
    weight, speed, square = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    weight[-1] = base
    for k in range(1, rounds + 1):
        score = np.bincount(text, scale * weight[feature], len(texts)) + weight[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -40, 40))) - toxic) / len(texts)
        slope = np.append(np.bincount(feature, scale * error[text], len(chosen)) + penalty * np.sign(weight[:-1]), error.sum())
        speed, square = 0.9 * speed + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weight -= 0.02 * (speed / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.999**k)) + 1e-9)
    return chosen, ratio[chosen] * weight[:-1], float(weight[-1])


def train(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> tuple[np.ndarray, np.ndarray, float]:
    """Fits on columns ``text, toxic``; the caller bounds the rows by ``sample_texts``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic = [], []
        for batch in batches:
            texts += batch.column(0).to_pylist()
            toxic += batch.column(1).to_pylist()
        slots, weights, base = fit(texts, np.array(toxic, bool))
        yield pa.RecordBatch.from_pydict({"slots": [slots.astype("<i8").tobytes()], "weights": [weights.astype("<f8").tobytes()], "base": [base]})

    rows = labelled.select("text", F.col("toxic").cast("int")).limit(sample_texts).repartition(1)
    model = rows.mapInArrow(run, "slots binary, weights binary, base double").first()
    if model is None:
        return np.empty(0, np.int64), np.empty(0), 0.0
    return np.frombuffer(model["slots"], "<i8"), np.frombuffer(model["weights"], "<f8"), model["base"]


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score``, the probability that the whole text is toxic. Null and empty texts get the intercept's."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, weights, base = shared.value
        table = np.zeros(1 << SLOT_BITS, np.float32)
        table[slots] = weights
        used = table != 0
        for batch in batches:
            text, slot = _features(batch.column(1).to_pylist(), used)
            total = np.bincount(text, table[slot], batch.num_rows) + base
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(total, -700, 700))))], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for testing: a fixed fifth of all ids."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """Scores all documents with a model fitted on labelled ones that are not held out.

    Labels are columns ``doc_id, toxic``; rows without a label or document are
    left out of fitting. The sample takes the ids with the smallest hashes.
    """
    usable = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_texts)
    # The sample holds at most sample_texts pairs of numbers.
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
    scored = score(docs, train(texts, sample_texts))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
