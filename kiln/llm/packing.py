"""Packing tokenised documents into fixed-length training sequences by bin completion.

Every document becomes its token ids plus a closing id; only documents longer
than a sequence are cut. How pieces combine depends on their lengths alone, so
the plan is made on the histogram of lengths, whose size is bounded by the
sequence length whatever the corpus: a branch-and-bound search fills the bin of
the largest remaining piece with undominated completions, applies a filling as
often as the counts allow, prunes by the waste still affordable and starts from
the best-fit packing as incumbent. Spark then numbers the pieces of each length
and looks up their places in the plan.
"""

from __future__ import annotations

import os
import string
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from kiln.llm.char_grams import portions, slices
from kiln.session import checkpoint_root
from kiln.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Distinct words whose ids a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
#: Characters of text whose new words go to the tokenizer together.
TEXT_GROUP = 1 << 22
#: Marks that may follow a word, alone or in runs. An apostrophe may start a contraction.
MARKS = string.punctuation.replace("'", "")
#: Letters whose lower case depends on their place or takes two characters.
SPECIAL_CASE = frozenset("\u03a3\u0130")

Pattern = tuple[int, ...]


def _strings(values: pa.Array) -> list[str]:
    """Much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def _plain(words: pa.Array) -> np.ndarray:
    """Which words are made of letters alone that lower-casing turns into one letter each."""
    plain = np.array(pc.utf8_is_alpha(words))
    wide = np.flatnonzero(plain & ~np.array(pc.string_is_ascii(words)))
    plain[wide] = [unicodedata.is_normalized("NFC", w) and not SPECIAL_CASE.intersection(w) for w in _strings(words.take(pa.array(wide)))]
    return plain


class WordEncoder(dict):
    """Little-endian ids of whole texts for a tokenizer that never joins tokens across white space.

    Equal words have equal ids, so each distinct word is encoded once and
    remembered. New words go to the tokenizer together, joined by spaces; the
    tokens that end a pre-token tell them apart again.
    """

    def __init__(self, spec: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(spec)
        # Lower-case letters need neither normalising nor splitting but at spaces.
        self.letters = Tokenizer.from_str(spec)
        self.letters.normalizer = normalizers.Sequence([])
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        vocab = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocab.values()) + 1, bool)
        for token, i in vocab.items():
            self.ends[i] = token.endswith("</w>")

    def _alone(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _learn_plain(self, words: list[str]) -> None:
        """Ids of lower-case words made of letters alone: one pre-token each."""
        for lo in range(0, len(words), 1024):
            some = words[lo : lo + 1024]
            ids = np.array(self.letters.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, dtype="<u4")
            cuts = ((np.flatnonzero(self.ends[ids]) + 1) * 4).tolist()
            if len(cuts) == len(some):
                raw = ids.tobytes()
                self.update(zip(some, (raw[a:b] for a, b in zip([0, *cuts], cuts))))
            else:
                self.update((w, self._alone(w)) for w in some)

    def _words(self, words: pa.Array) -> list[bytes]:
        """The ids of each of the distinct ``words``.

        Case never changes ids, and marks after letters are a pre-token of their
        own, so of such words only the lower-case letters are looked up.
        """
        core = pc.utf8_rtrim(words, MARKS)
        plain = _plain(core)
        found = pc.if_else(pa.array(plain), pc.utf8_lower(core), words).dictionary_encode()
        units = _strings(found.dictionary)
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        new = [(u, p) for u, p in zip(units, _plain(found.dictionary).tolist()) if u not in self]
        self._learn_plain([u for u, p in new if p])
        self.update((u, self._alone(u)) for u, p in new if not p)
        known = [self[u] for u in units]
        ids = [known[k] for k in found.indices.to_numpy().tolist()]
        marked = np.flatnonzero(plain & np.array(pc.not_equal(core, words)))
        for k, word, letters in zip(marked.tolist(), _strings(words.take(pa.array(marked))), pc.utf8_length(core).to_numpy()[marked].tolist()):
            marks = word[letters:]
            if marks not in self:
                self[marks] = self._alone(marks)
            ids[k] += self[marks]
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as the tokenizer gives them without special tokens added."""
        for part in portions(texts, TEXT_GROUP):
            words = pc.split_pattern(pc.replace_substring(pa.array(texts[part], pa.string()), "\n", " "), " ")
            found = words.flatten().dictionary_encode()
            ids, number, ends = self._words(found.dictionary), found.indices.to_numpy().tolist(), words.offsets.to_numpy().tolist()
            for lo, hi in zip(ends, ends[1:]):
                yield b"".join(map(ids.__getitem__, number[lo:hi]))


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(spec: str) -> WordEncoder:
    """One encoder per Python worker and tokenizer, kept between tasks."""
    key = zlib.crc32(spec.encode())
    if key not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(spec)
    return _ENCODERS[key]


def token_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """Documents as token pieces of at most ``sequence_tokens``.

    Columns: ``doc_id, piece, start, length, ids_crc32``, with ``keep_ids`` also
    ``ids``, and ``part, place``: the piece's number among those of its length
    in its task. A null text counts as empty and gives the closing id alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, part int, place bigint" + ", ids array<int>" * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = _encoder(spec.value), TaskContext.get().partitionId(), Counter()
        for batch in slices(batches):
            rows, ids = [], []
            for doc_id, raw in zip(batch.column(0).to_pylist(), encoder.encode([t or "" for t in batch.column(1).to_pylist()])):
                raw += end
                for k, lo in enumerate(range(0, len(raw), 4 * sequence_tokens)):
                    piece = raw[lo : lo + 4 * sequence_tokens]
                    n = len(piece) // 4
                    rows.append((doc_id, k, lo // 4, n, zlib.crc32(piece), part, seen[n]))
                    seen[n] += 1
                    if keep_ids:
                        ids.append(np.frombuffer(piece, dtype="<i4"))
            columns = list(zip(*rows)) or [[]] * 7
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"]
            if keep_ids:
                arrays, names = [*arrays, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)
        # The worker lives on for other tasks, which need the memory.
        encoder.clear()
        pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Best-fit decreasing on a histogram of lengths: patterns and how many bins have each."""
    open_bins: dict[int, list[tuple[Pattern, int]]] = {}
    residuals: list[int] = []

    def put(room: int, pattern: Pattern, n: int) -> None:
        if room not in open_bins:
            open_bins[room] = []
            residuals.insert(bisect_left(residuals, room), room)
        open_bins[room].append((pattern, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(residuals, length)
            if at == len(residuals):
                room, pattern, bins = capacity, (), left
            else:
                room = residuals[at]
                pattern, bins = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room], residuals[at]
            each = min(room // length, left)
            use = min(bins, left // each)
            if pattern and bins > use:
                put(room, pattern, bins - use)
            put(room - each * length, pattern + (length,) * each, use)
            left -= each * use
    return [bin_ for bins in open_bins.values() for bin_ in bins]


def completions(counts: dict[int, int], lengths: list[int], room: int, waste: int, most: int = 24) -> list[Pattern]:
    """Undominated fillings of ``room`` that waste at most ``waste``, tightest first.

    ``lengths`` is sorted. A single piece that fits exactly dominates every other
    filling. Of the rest only maximal fillings count, and one whose pieces fit
    into another's largest piece is dominated by it. At most ``most`` are kept.
    """
    if room == 0 or not lengths or lengths[0] > room:
        return [()] if room <= waste else []
    if counts.get(room):
        return [(room,)]
    found: list[tuple[int, Pattern]] = []
    looked = 0

    def fill(space: int, top: int, chosen: Pattern) -> bool:
        nonlocal looked
        looked += 1
        at = bisect_right(lengths, min(space, top)) - 1
        extended = False
        while at >= 0:
            length = lengths[at]
            if counts[length] > chosen.count(length):
                extended = True
                if fill(space - length, length, (*chosen, length)) or looked > 40 * most:
                    return True
                if len(chosen) and space - length > waste and 2 * length <= space:
                    break
            at -= 1
        if not extended and space <= waste and (not chosen or lengths[0] > space or all(counts[x] <= chosen.count(x) for x in lengths[: bisect_right(lengths, space)])):
            found.append((space, chosen))
        return len(found) >= most

    fill(room, room, ())
    found.sort(key=lambda f: (f[0], len(f[1])))
    kept: list[Pattern] = []
    for _, pattern in found:
        if not any(len(pattern) > 1 and sum(pattern) <= max(better) for better in kept if better):
            kept.append(pattern)
    return kept


def plan_bins(counts: dict[int, int], capacity: int, node_limit: int = 20_000) -> list[tuple[Pattern, int]]:
    """Patterns of lengths and the number of bins that use each, covering ``counts`` exactly.

    Bin completion: the search fills the bin of the largest remaining length,
    trying its fillings in turn, and gives up a branch whose waste could no
    longer beat the incumbent. It starts from the best-fit packing and ends at the
    lower bound or after ``node_limit`` fillings, with the best found. As a branch
    looks at a bounded number of fillings, a better plan may exist.
    """
    counts = {n: c for n, c in counts.items() if c}
    total = sum(n * c for n, c in counts.items())
    best = best_fit(counts, capacity)
    best_bins = sum(c for _, c in best)
    bound = max(-(-total // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))
    nodes = 0
    left, lengths, path = dict(counts), sorted(counts), []

    def take(pattern: Pattern, times: int) -> None:
        for n, each in Counter(pattern).items():
            if left[n] == 0:
                lengths.insert(bisect_left(lengths, n), n)
            left[n] -= each * times
            if left[n] == 0:
                lengths.remove(n)

    def options(used: int, waste: int) -> Iterator[tuple[Pattern, int]]:
        largest = lengths[-1]
        left[largest] -= 1
        some = completions(left, [n for n in lengths if left[n]], capacity - largest, (best_bins - 1) * capacity - total - waste)
        left[largest] += 1
        for filling in some:
            pattern = (largest, *filling)
            yield pattern, min(left[n] // each for n, each in Counter(pattern).items())

    stack = [(options(0, 0), 0, 0)] if lengths and best_bins > bound else []
    while stack and nodes < node_limit and best_bins > bound:
        branch, used, waste = stack[-1]
        step = next(branch, None)
        if step is None:
            stack.pop()
            if path:
                pattern, times = path.pop()
                take(pattern, -times)
            continue
        nodes += 1
        pattern, times = step
        now_used, now_waste = used + times, waste + times * (capacity - sum(pattern))
        if now_waste > (best_bins - 1) * capacity - total:
            continue
        take(pattern, times)
        path.append((pattern, times))
        if lengths:
            stack.append((options(now_used, now_waste), now_used, now_waste))
            continue
        best, best_bins = list(path), now_used
        path.pop()
        take(pattern, -times)
    return best


def _places(plan: list[tuple[Pattern, int]]) -> tuple[np.ndarray, ...]:
    """For each run of pieces of a length: length, first number, first sequence and offset, sorted by length and number."""
    seen: Counter = Counter()
    rows, sequence = [], 0
    for pattern, times in plan:
        offset = 0
        for n in pattern:
            rows.append((n, seen[n], sequence, offset))
            seen[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return table[:, 0], table[:, 1], table[:, 2], table[:, 3]


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and the gapless ``offset`` to the pieces of ``token_pieces``.

    Pieces of equal length are interchangeable, so ties need no rule beyond
    their order within a task. An empty table stays empty.
    """
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    by_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    numbered = by_part.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    # At most one row per possible length reaches the driver.
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_bins(counts, sequence_tokens))
    names = [c for c in pieces.columns if c not in ("part", "place")]
    rows = pieces.join(numbered, ["length", "part"]).select(*names, (F.col("before") + F.col("place")).alias("number"))
    schema = ", ".join(f"{c} {t}" for c, t in rows.drop("number").dtypes) + ", sequence_id bigint, offset bigint"
    found = rows.sparkSession.sparkContext.broadcast(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, sequence, offset = found.value
        slots = (length << 44) | first
        for batch in batches:
            number = batch.column(len(names)).to_numpy()
            at = np.searchsorted(slots, (batch.column(names.index("length")).to_numpy() << 44) | number, side="right") - 1
            ids = sequence[at] + number - first[at]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], pa.array(ids), pa.array(offset[at])], names=[*names, "sequence_id", "offset"])

    return rows.mapInArrow(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file))
