"""Word shingles of many texts at once, as arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
CHUNK_BYTES = 4_000_000

_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def text_chunks(frame: pd.DataFrame, text: str = "text") -> Iterator[pd.DataFrame]:
    """Cuts a batch where its texts add up to a few megabytes; a longer text stands alone."""
    sizes = frame[text].str.len().fillna(0).to_numpy().cumsum()
    for _, part in frame.groupby(sizes // CHUNK_BYTES, sort=True):
        yield part


def shingle_counts(texts: pd.Series, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, ...]:
    """Distinct shingles of each text: row number, 64-bit hash, count.

    Words are runs of ASCII digits and letters in either case and of all
    characters beyond ASCII. A text of fewer words than ``size`` is one shingle,
    one without words (or NULL) has none. Sorted by row, then hash.
    """
    packed = [("" if t is None or t != t else t).lower().encode("utf-8", "replace") + b" " for t in texts]
    data = np.frombuffer(b" " + b"".join(packed), dtype=np.uint8)
    ends = np.cumsum([len(p) for p in packed])
    is_word = _WORD_BYTE[data].view(np.int8)
    edges = np.diff(is_word)
    first, last = np.nonzero(edges == 1)[0] + 1, np.nonzero(edges == -1)[0] + 1
    if not len(first):
        none = np.zeros(0, dtype=np.int64)
        return none, none.astype(np.uint64), none
    # The hash of a word is the difference of two prefix sums, scaled back to its start.
    powers = np.cumprod(np.full(len(data), _BASE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    back = np.cumprod(np.full(len(data), inverse))
    word = mix((sums[last] - sums[first]) * back[first])
    row = np.searchsorted(ends, first - 1, side="right")

    starts = np.searchsorted(row, np.arange(len(packed)))
    counts = np.diff(np.append(starts, len(row)))
    joined = word.copy()
    for k in range(1, size):
        # Past the end of a short text there is nothing to add.
        same = row[k:] == row[:-k] if k < len(row) else row[:0] == 0
        joined[: len(same)] += np.where(same, word[k:] * np.uint64(2 * k * k + 2 * k + 1), np.uint64(0))
    place = np.arange(len(row)) - starts[row]
    whole = place <= np.maximum(counts[row] - size, 0)
    row, joined = row[whole], mix(joined[whole])
    bounds = np.searchsorted(row, np.arange(len(packed) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        joined[a:b].sort()
    new = np.concatenate([[True], (joined[1:] != joined[:-1]) | (row[1:] != row[:-1])])
    at = np.nonzero(new)[0]
    return row[at], joined[at], np.diff(np.append(at, len(joined)))
