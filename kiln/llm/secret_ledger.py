"""Credentials in versioned texts, found once per distinct content.

Every historical version of every path is addressed by the SHA-256 of its
text. A ledger remembers which contents were scanned by which version of the
rules; only pairs it does not know are scanned, and findings are joined back to
all paths and versions that hold the content. Contents travel compressed, once
per distinct text and task.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import checkpoint_root
from kiln.sources.tables import read_table

#: Kind of secret: pattern, the group that holds the secret, and the fewest characters it has.
RULES: dict[str, tuple[str, int, int]] = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Part of every ledger row; a change to the rules must change it.
RULES_VERSION = 1
FINDINGS = "array<struct<kind:string,start:bigint,end:bigint,secret_start:bigint,secret_end:bigint>>"


def find_secrets(text: str) -> list[dict]:
    """All findings of one text, by start and then in the order of the rules; offsets count code points."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(RULES.items()):
        for m in re.finditer(pattern, text, re.ASCII):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), rank, {"kind": kind, "start": m.start(), "end": m.end(), "secret_start": m.start(group), "secret_end": m.end(group)}))
    return [f for *_, f in sorted(found, key=lambda f: f[:2])]


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each distinct text of a task once: its address and the compressed text."""
    seen, pack = set(), zstandard.ZstdCompressor(level=1)
    for batch in batches:
        blobs, bodies = [], []
        for text in batch.column(0).to_pylist():
            blob = hashlib.sha256(text).digest()
            if blob not in seen:
                seen.add(blob)
                blobs.append(blob)
                bodies.append(pack.compress(text))
        yield pa.RecordBatch.from_arrays([pa.array(blobs, pa.binary()), pa.array(bodies, pa.binary())], names=["blob", "body"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), *((n, pa.int64()) for n in ("start", "end", "secret_start", "secret_end"))]))
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        found = [find_secrets(unpack.decompress(b).decode("utf-8", "replace") if b else "") for b in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["blob", "findings"])


def scan_new(versions: DataFrame, ledger: DataFrame | None = None, text_col: str = "text") -> DataFrame:
    """Ledger rows ``blob, rules_version, findings`` for the contents of ``versions`` that ``ledger`` lacks under the current rules."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    bodies = versions.select(text.alias("text")).mapInArrow(_contents, "blob binary, body binary")
    if ledger is not None:
        bodies = bodies.join(ledger.where(F.col("rules_version") == RULES_VERSION).select("blob"), "blob", "left_anti")
    found = bodies.dropDuplicates(["blob"]).mapInArrow(_scan, f"blob binary, findings {FINDINGS}")
    return found.select("blob", F.lit(RULES_VERSION).alias("rules_version"), "findings")


def _address(text_col: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"), 256))


def _known(versions: DataFrame, ledger: DataFrame | None, text_col: str) -> DataFrame:
    """The ledger with the contents of ``versions`` that it lacked, now scanned."""
    checkpoint_root(versions.sparkSession)
    new = scan_new(versions, ledger, text_col).checkpoint()
    return new if ledger is None else ledger.select("blob", "rules_version", "findings").unionByName(new)


def _held(known: DataFrame) -> DataFrame:
    """Contents with secrets. Most hold none, so only these travel to the rows."""
    return known.where((F.col("rules_version") == RULES_VERSION) & (F.size("findings") > 0)).select("blob", "findings")


def secrets_by_path(versions: DataFrame, ledger: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Findings of every version, and the ledger with the newly scanned contents added.

    The first result has one row per row of ``versions``: its id, the content's
    address ``blob`` and ``findings`` (empty where there are none). A null text
    counts as empty; repeated rows stay; other columns are ignored.
    """
    known = _known(versions, ledger, text_col)
    manifest = versions.select(F.col(id_col), _address(text_col).alias("blob"))
    none = F.array().cast(FINDINGS)
    return manifest.join(_held(known), "blob", "left").select(id_col, "blob", F.coalesce("findings", none).alias("findings")), known


def redact(docs: DataFrame, mark: str = "[secret]", text_col: str = "text", ledger: DataFrame | None = None) -> DataFrame:
    """``docs`` with the secret part of every finding replaced by ``mark``; overlapping findings get one mark. A null text stays null.

    Each distinct content is scanned once, unless ``ledger`` knows it already. Rows find
    their findings by the address of their text, so ids don't matter.
    """
    names = docs.columns
    at = names.index(text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column(0).flatten()
            texts = columns[at].to_pylist()
            for k, found in enumerate(batch.column(1).to_pylist()):
                if not found:
                    continue
                text, out, done = texts[k], [], 0
                for a, b in sorted((f["secret_start"], f["secret_end"]) for f in found):
                    if a >= done:
                        out += [text[done:a], mark]
                    done = max(done, b)
                texts[k] = "".join(out) + text[done:]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names)

    held = _held(_known(docs, ledger, text_col))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), _address(text_col).alias("blob"))
    return rows.join(held, "blob", "left").select("doc", "findings").mapInArrow(cut, docs.schema)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, spans and a digest of the secrets in every document."""
    found, _ = secrets_by_path(read_table(spark, tables_dir, "documents"))
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, RULES), F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
