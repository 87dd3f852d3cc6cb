"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what the next one
reads. All but the last return the columns of ``documents``; every stage works
on all rows its predecessor kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm import packing, quality_model, repeats, secret_ledger, simhash
from kiln.session import scratch_path
from kiln.sources.tables import read_table


def keep_fluent(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose perplexity under the model of trusted text is too high for their language."""
    # Ids may be null or repeated. Rows that agree in all of this get the same verdict.
    key = F.unhex(F.sha2(F.concat(F.to_json(F.struct("doc_id", "lang")), F.coalesce("text", F.lit(""))), 256))
    keyed = docs.withColumn("_key", key)
    judged = quality_model.judge(keyed, read_table(spark, tables_dir, "labels"), carried=["_key"])
    return keyed.join(judged.where(~F.col("kept")).select("_key"), "_key", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: that with the smallest id, null last."""
    # Ids may be null or repeated, so rows are told apart by numbers of their own. These are written, since they could change if rows were read again.
    path = scratch_path(spark, "corpus-rows")
    docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = simhash.near_duplicates(rows.select("row", F.col("doc.text").alias("text")), id_col="row").select(F.col("doc_id").alias("row"), "component_id")
    by_id = F.struct(F.col("doc.doc_id").isNull().alias("no_id"), F.col("doc.doc_id").alias("id"), "row")
    kept = groups.join(rows.select("row", by_id.alias("by_id")), "row").groupBy("component_id").agg(F.min("by_id").alias("first"))
    return rows.join(kept.select(F.col("first.row").alias("row")), "row", "left_semi").select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds; characters cut in half go with them. Documents with nothing left are dropped."""
    others = F.struct(*[c for c in docs.columns if c != "text"], F.col("text").isNull().alias("no_text"))
    cut = repeats.remove_repeats(docs.select("doc_id", "text", others.alias("others")), carried_col="others", whole_characters=True)
    rows = cut.select("carried.*", "spans", F.when(~F.col("carried.no_text"), F.col("kept").cast("string")).alias("text"))
    left = rows.where((F.size("spans") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces every credential by a mark."""
    return secret_ledger.redact(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens, with the token ids of every piece."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=True))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_fluent),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, writing each result to the shared folder before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
