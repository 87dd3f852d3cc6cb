"""Character n-grams of many texts at once, as integer codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bits of a code that one unit takes.
BITS = 12
#: Characters from here on are two units: one from here on for the upper bits, then the lower bits.
WIDE = 0xEF0


def characters(texts: list[str | None], pad: str = "") -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased characters of all texts in a row as units, each text after ``pad``, and how many units each text has with it."""
    padded = [pad + (t or "").lower() for t in texts]
    chars = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    sizes = np.fromiter(map(len, padded), np.int64, len(padded))
    wide = chars >= WIDE
    if wide.any():
        text = np.repeat(np.arange(len(sizes)), sizes)
        sizes = sizes + np.bincount(text[wide], minlength=len(sizes))
        low = (np.cumsum(1 + wide) - 1)[wide]
        upper, lower = WIDE + (chars[wide] >> BITS), chars[wide] & ((1 << BITS) - 1)
        chars = np.repeat(chars, 1 + wide)
        chars[low - 1], chars[low] = upper, lower
    return chars, sizes


def grams(chars: np.ndarray, sizes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams inside single texts, and the text of each."""
    if len(chars) < n:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    code = chars[: len(chars) - n + 1].copy()
    for k in range(1, n):
        code = (code << BITS) | chars[k : len(chars) - n + 1 + k]
    text = np.repeat(np.arange(len(sizes)), sizes)
    inside = text[: len(code)] == text[n - 1 :]
    return code[inside], text[: len(code)][inside]


def portions(texts: list[str | None], most_chars: int = 1 << 21) -> Iterator[slice]:
    """Slices of ``texts`` with about ``most_chars`` characters each, one text at least."""
    lo, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= most_chars:
            yield slice(lo, k + 1)
            lo, size = k + 1, 0
    if lo < len(texts):
        yield slice(lo, len(texts))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, so that what is made of them takes little memory at once."""
    return (batch.slice(k, rows) for batch in batches for k in range(0, batch.num_rows, rows))
