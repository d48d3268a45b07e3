"""Token ids of many texts, with each different word encoded once."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pandas as pd

# A space after a visible character always opens a new word for byte-level vocabularies.
# The pattern begins with the space itself, which is quick to search for.
WORD_START = re.compile(r" (?<=[\w!-~] )")
VISIBLE = re.compile(r"[\w!-~]")
MOST_WORDS = 1_000_000  # kept between batches, and between tasks of one Python process
JOINED_WORDS = 50


class WordTokens:
    """Encodes whole texts exactly as the ``tokenizers`` library does, only faster.

    A byte-level vocabulary never joins letters across the start of a word, so
    the ids of a text are those of its words in a row. Other vocabularies go
    through the library text by text.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        size = self.library.get_vocab_size()
        split = self.library.pre_tokenizer
        self.by_word = type(split).__name__ == "ByteLevel" and not split.add_prefix_space
        self.by_word &= self.library.normalizer is None
        self.id_bytes = 2 if size <= 1 << 16 else 4
        self.spelled = np.array([len(self.library.id_to_token(i) or "") for i in range(size)])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str | bytes, int] = {}
        self.ids, self.ends = np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if not self.by_word:
            return self._plain(texts)
        words = [WORD_START.split(t) for t in texts]
        for found in words:
            found[0] = found[0].encode()  # opens the text: as bytes it differs from the word after a space
        codes, names = pd.factorize(np.array([w for found in words for w in found], dtype=object))
        if len(self.known) > MOST_WORDS:
            self._forget()
        self._learn([w for w in names if w not in self.known])
        at = np.array([self.known[w] for w in names], dtype=np.int64)[codes]
        sizes = self.ends[at + 1] - self.ends[at]
        stops = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.ends[at] - (stops - sizes), sizes) + np.arange(sizes.sum())]
        last = np.cumsum([len(found) for found in words]) - 1
        return ids, np.diff(stops[last], prepend=0)

    def _plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.library.encode_batch(texts, add_special_tokens=False)]
        sizes = np.array([len(x) for x in found], dtype=np.int64)
        return np.concatenate([np.zeros(0, dtype=np.int64), *map(np.asarray, found)]).astype(np.int64), sizes

    def _learn(self, words: list[str | bytes]) -> None:
        """Encodes new words: those that may stand in a row together, the others one by one."""
        joined, alone = [], []
        for w in words:
            together = w and isinstance(w, str) and VISIBLE.match(w[-1])
            (joined if together else alone).append(w)
        rows = [" " + " ".join(joined[k : k + JOINED_WORDS]) for k in range(0, len(joined), JOINED_WORDS)]
        ids, _ = self._plain(rows)
        # The bytes that ids spell tell where each word ends.
        upto = np.cumsum(self.spelled[ids])
        ends = np.searchsorted(upto, np.cumsum([len(w.encode()) + 1 for w in joined]), side="left") + 1
        more, sizes = self._plain([" " + w if isinstance(w, str) else w.decode() for w in alone])
        start = len(self.ids)
        self.ids = np.concatenate([self.ids, ids, more])
        self.ends = np.concatenate([self.ends, start + ends, start + len(ids) + np.cumsum(sizes)]).astype(np.int64)
        self.known |= {w: k for k, w in enumerate([*joined, *alone], start=len(self.known))}


@lru_cache(1)
def word_tokens(path: str) -> WordTokens:
    """The encoder of this process; later tasks find the words of earlier ones encoded."""
    return WordTokens(path)
