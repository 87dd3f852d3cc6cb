"""SentencePiece encoding and decoding by joins against the piece table.

Where no piece holds two neighbouring characters in a row, no merge can join them,
so texts are cut there and each distinct fragment of a block of texts is encoded once.
Byte-pair models apply merges in order of rank: every round joins the neighbouring
parts of all fragments to the table of merges, and each fragment takes its best one.
Texts stay in their partition, so encoding needs neither a shuffle nor scratch files.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.tables import read_table

SPACE = "▁"
#: Longer fragments, such as runs of one mark, go to the library's own encoder: each round takes one merge of a fragment.
LONGEST_FRAGMENT = 127
#: Characters whose distinct fragments are encoded together, which bounds a task's memory.
BLOCK_CHARS = 16 << 20
#: Fragments merged side by side, few enough for a processor's cache.
MERGED = 1 << 14
#: Fragments whose ids are put together at once.
SLICE = 1 << 20
NO_MERGE = np.iinfo(np.int64).max


def _plain(sp: sentencepiece.SentencePieceProcessor) -> list[int]:
    return [i for i in range(sp.get_piece_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]


class Cutter:
    """Cuts texts between characters that no piece holds in a row."""

    def __init__(self, sp: sentencepiece.SentencePieceProcessor):
        pairs = {p[k : k + 2] for p in map(sp.id_to_piece, _plain(sp)) for k in range(len(p) - 1)}
        kinds = {c: k for k, c in enumerate(sorted(set("".join(pairs))), 1)}
        self.kind = np.zeros(0x110000, np.uint16)
        for c, k in kinds.items():
            self.kind[ord(c)] = k
        self.apart = np.ones((len(kinds) + 1, len(kinds) + 1), bool)
        for a, b in pairs:
            self.apart[kinds[a], kinds[b]] = False

    def fragments(self, text: str) -> list[str]:
        text = SPACE + text.replace(" ", SPACE)
        kind = self.kind[np.frombuffer(text.encode("utf-32-le"), "<u4")]
        cuts = (np.flatnonzero(self.apart[kind[:-1], kind[1:]]) + 1).tolist()
        return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]


class Merger:
    """Encodes many fragments side by side. A part is the id of its piece, or the bitwise complement of its code point if it has none."""

    def __init__(self, sp: sentencepiece.SentencePieceProcessor):
        ids = {sp.id_to_piece(i): i for i in _plain(sp)}
        self.char = ~np.arange(0x110000, dtype=np.int64)
        for piece, i in ids.items():
            if len(piece) == 1:
                self.char[ord(piece)] = i
        halves = [(ids[p[:k]], ids[p[k:]], i, round(-sp.get_score(i))) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        left, right, self.whole, self.rank = np.array(sorted(halves) or np.empty((0, 4)), np.int64).T
        self.pair = left << 32 | right
        self.first_byte = sp.piece_to_id("<0x00>")

    def _ranked(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge and then its place, which orders merges; ``NO_MERGE`` where the table has none."""
        pair = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        row = np.minimum(np.searchsorted(self.pair, pair), max(len(self.pair) - 1, 0))
        return np.where(self.pair[row] == pair, self.rank[row] << 32 | place, NO_MERGE) if len(self.pair) else np.full(len(pair), NO_MERGE)

    def encode(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all fragments in a row and how many each has. No fragment is empty."""
        part = self.char[np.frombuffer("".join(fragments).encode("utf-32-le"), "<u4")]
        owner = np.repeat(np.arange(len(fragments)), np.fromiter(map(len, fragments), np.int64, len(fragments)))
        place = np.arange(len(part))
        done = []
        merge = np.full(len(part), NO_MERGE)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        merge[inner] = self._ranked(part[inner], part[inner + 1], place[inner])
        while len(part):
            opens = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(merge, opens)
            more = best < NO_MERGE
            going = np.repeat(more, np.diff(np.r_[opens, len(part)]))
            done.append((owner[~going], part[~going]))
            part, owner, place, merge = part[going], owner[going], place[going], merge[going]
            at = np.searchsorted(place, best[more] & 0xFFFFFFFF)
            part[at] = self.whole[np.searchsorted(self.pair, part[at] << 32 | part[at + 1])]
            stays = np.ones(len(part), bool)
            stays[at + 1] = False
            at -= np.arange(len(at))
            part, owner, place, merge = part[stays], owner[stays], place[stays], merge[stays]
            # Only the pairs on both sides of a new part change.
            merge[at] = NO_MERGE
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[changed + 1 < len(part)]
            changed = changed[owner[changed] == owner[changed + 1]]
            merge[changed] = self._ranked(part[changed], part[changed + 1], place[changed])
        owner, part = (np.concatenate(x) for x in zip(*done)) if done else (np.empty(0, np.int64),) * 2
        order = np.argsort(owner, kind="stable")
        owner, part = owner[order], part[order]
        # Characters without a piece become their bytes.
        strange, which = np.unique(part[part < 0], return_inverse=True)
        octets = [chr(~c).encode() for c in strange.tolist()]
        times = np.ones(len(part), np.int64)
        times[part < 0] = np.fromiter(map(len, octets), np.int64, len(octets))[which]
        ids = np.repeat(part, times)
        if len(strange):
            table = np.array([list(o.ljust(4, b"\0")) for o in octets], np.int64)
            byte = np.arange(len(ids)) - np.repeat(np.cumsum(times) - times, times)
            row = np.searchsorted(strange, ids[ids < 0])
            ids[ids < 0] = table[row, byte[ids < 0]] + self.first_byte
        return ids.astype(np.int32), np.bincount(np.repeat(owner, times), minlength=len(fragments))


def encode(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, ids``: the ids the model gives to each whole text, without control ids.

    Null and empty texts have no ids. Repeated rows and null doc_ids stay; other
    columns are ignored; an empty table gives an empty one.
    """
    with open(model_file, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        # The library puts a space mark before a text; a line break keeps it apart from the fragment.
        lead = len(library.encode(SPACE + "\n"))
        cutter, merger = Cutter(library), Merger(library)

        def block() -> Iterator[pa.RecordBatch]:
            """The ids of the texts gathered so far."""
            words = list(numbers)
            short = np.fromiter((len(w) <= LONGEST_FRAGMENT for w in words), bool, len(words))
            plain = [w for w in words if len(w) <= LONGEST_FRAGMENT]
            pieces, counts = (np.concatenate(x) for x in zip(*(merger.encode(plain[k : k + MERGED]) for k in range(0, len(plain) or 1, MERGED))))
            overlong = [library.encode("\n" + words[n])[lead:] for n in np.flatnonzero(~short).tolist()]
            length, first = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
            length[short], length[~short] = counts, np.fromiter(map(len, overlong), np.int64, len(overlong))
            first[short] = np.cumsum(counts) - counts
            first[~short] = len(pieces) + np.cumsum(length[~short]) - length[~short]
            pieces = np.concatenate([pieces, *(np.array(x, np.int32) for x in overlong)])
            ends = np.concatenate([[0], np.cumsum([len(c) for c in codes])]).astype(np.int64)
            lo = 0
            while lo < len(ids):
                hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + SLICE, side="right")) - 1)
                some = np.concatenate(codes[lo:hi])
                after = np.concatenate([[0], np.cumsum(length[some])])
                at = np.repeat(first[some] - after[:-1], length[some]) + np.arange(after[-1])
                values = pa.ListArray.from_arrays(pa.array(after[ends[lo : hi + 1] - ends[lo]], pa.int32()), pa.array(pieces[at], pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(ids[lo:hi], pa.int64()), values], names=["doc_id", "ids"])
                lo = hi

        def fresh() -> tuple:
            numbers = defaultdict()
            numbers.default_factory = numbers.__len__
            return [], [], numbers, 0

        ids, codes, numbers, chars = fresh()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                words = cutter.fragments(text) if text else []
                ids.append(doc_id)
                codes.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                chars += len(text or "")
                if chars >= block_chars:
                    yield from block()
                    ids, codes, numbers, chars = fresh()
        if ids:
            yield from block()

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; the exact inverse of ``encode`` but for a null text, which comes back empty."""
    with open(model_file, "rb") as f:
        model = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([library.decode(i) if i else "" for i in batch.column(1).to_pylist()], pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, text string")


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of every document."""
    return encode(read_table(spark, tables_dir, "documents"), model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
