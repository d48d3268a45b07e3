"""Subword encoding that varies from word to word, and its exact inverse.

A merge-type vocabulary joins neighbouring pieces by rank. Skipping some of the
candidates gives other valid segmentations of the same word, which makes a
model trained on them sturdier. Whether a candidate is skipped follows from a
keyed hash of the document's id and the word's place in it, so a task that runs
again gives the same pieces. All different words of a batch are merged at once
without skips, each round applying the best-ranked candidate of every word. A
word is merged anew only where it skips one of the merges so applied.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType

from blotter.llm.word_arrays import mix, text_chunks

SPACE = "▁"
WORD = re.compile(" *[^ ]+| +")
NO_MERGE = np.iinfo(np.int32).max
PAIR_BITS = 22  # a piece's number, or that of a character without one


@dataclass
class MergeVocabulary:
    """Pieces of a vocabulary and the pairs that merge into them."""

    letters: np.ndarray  # piece of each character; past the pieces where it has none
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    spelled: list[bytes]

    @classmethod
    def load(cls, path: str) -> MergeVocabulary:
        """Reads a sentencepiece model of the merge type with byte pieces."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.vocab_size()
        plain = {
            model.id_to_piece(i): i
            for i in range(size)
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        spelled = [b""] * size
        for piece, i in plain.items():
            spelled[i] = piece.replace(SPACE, " ").encode()
        byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        for b, i in enumerate(byte_ids):
            spelled[i] = bytes([b])
        letters = np.arange(0x110000, dtype=np.int64) + size
        pairs = []
        order = {i: n for n, i in enumerate(sorted(plain.values(), key=lambda i: (-model.get_score(i), i)))}
        for piece, i in plain.items():
            if len(piece) == 1:  # a space mark in the text itself must not read as a space
                letters[ord(piece.replace(SPACE, " "))] = i
            for cut in range(1, len(piece)):
                left, right = plain.get(piece[:cut]), plain.get(piece[cut:])
                if left is not None and right is not None:
                    pairs.append(((left << PAIR_BITS) | right, order[i], i))
        pairs = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 3)
        return cls(letters, pairs[:, 0], pairs[:, 1].astype(np.int32), pairs[:, 2], byte_ids, spelled)


def encode_with_dropout(
    documents: DataFrame,
    vocabulary: MergeVocabulary,
    doc_id: str = "doc_id",
    text: str = "text",
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Piece numbers per document, with each candidate merge skipped at rate ``dropout``.

    Returns ``id``, ``ids`` and ``lossless`` (decoding gives the text back). Each
    word draws its skips anew wherever it occurs; rows that repeat an id and a
    text are encoded alike. A NULL text has NULL ids, an empty one has none. Characters
    without a piece, and the space mark itself, are spelled in bytes.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    key = F.xxhash64(F.col(doc_id), F.lit(seed))
    rows = documents.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), key.alias("key"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = MergeEncoder(shared.value, dropout)
        for batch in batches:
            for part in text_chunks(batch):
                given = part["text"].notna().to_numpy()
                texts = part["text"].where(given, "").tolist()
                ids, starts = encoder.encode(texts, part["key"].to_numpy())
                back = encoder.decode(ids, starts)
                lists = np.split(ids.astype(np.int32), starts[1:])
                yield pd.DataFrame(
                    {
                        "id": part["id"],
                        "ids": [x if g else None for x, g in zip(lists, given, strict=True)],
                        "lossless": [a == b for a, b in zip(texts, back, strict=True)],
                    }
                )

    schema = rows.select("id").schema.add("ids", ArrayType(IntegerType())).add("lossless", BooleanType())
    return rows.mapInPandas(encode, schema)


def decode_documents(encoded: DataFrame, vocabulary: MergeVocabulary, ids: str = "ids") -> DataFrame:
    """``encoded`` with a last column ``text`` spelled from its piece numbers; NULL stays NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        decoder = MergeEncoder(shared.value, 0)
        for lists in batches:
            given = [x for x in lists if x is not None]
            starts = np.cumsum([0, *map(len, given)])[:-1]
            flat = np.concatenate([*given, np.zeros(0)]).astype(np.int64)
            texts = iter(decoder.decode(flat, starts))
            yield pd.Series([None if x is None else next(texts) for x in lists], dtype=object)

    return encoded.withColumn("text", decode(ids))


class MergeEncoder:
    """Encodes and decodes many texts at once with one vocabulary."""

    def __init__(self, vocabulary: MergeVocabulary, dropout: float):
        self.vocabulary = vocabulary
        self.pairs = pd.Index(vocabulary.pairs)
        self.limit = np.uint64(int(dropout * (1 << 32)))
        self.lengths = np.array([len(s) for s in vocabulary.spelled])
        self.offsets = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(vocabulary.spelled), dtype=np.uint8)

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' piece numbers in a row, and where each text starts; each text has a key."""
        words = [WORD.findall(" " + t) if t else [] for t in texts]
        counts = np.array([len(w) for w in words], dtype=np.int64)
        if not counts.sum():
            return np.zeros(0, dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
        first_word = np.cumsum(counts) - counts
        order, names = pd.factorize(np.array([w for ws in words for w in ws], dtype=object))
        pieces, starts, merges = self._merge(names)
        if self.limit:
            place = np.arange(len(order)) - np.repeat(first_word, counts)
            drawn = mix(mix(np.repeat(keys.astype(np.uint64), counts)) + place.astype(np.uint64))
            again = self._skipping(order, drawn, merges, len(names))
            if len(again):
                varied, at, _ = self._merge(names[order[again]], drawn[again])
                order[again] = len(names) + np.arange(len(again))
                starts = np.concatenate([starts, at + len(pieces)])
                pieces = np.concatenate([pieces, varied])
        lengths = np.diff(np.append(starts, len(pieces)))
        per_word = lengths[order]
        ids = pieces[_ranges(starts[order], per_word)]
        ends = np.concatenate([[0], np.cumsum(per_word)])
        return ids, ends[first_word]

    def _skipping(self, order: np.ndarray, key: np.ndarray, merges: tuple, words: int) -> np.ndarray:
        """Which of the words in ``order`` skip a merge that they undergo without skips."""
        word, spot, merged = merges
        counts = np.bincount(word, minlength=words)
        at = _ranges((np.cumsum(counts) - counts)[order], counts[order])
        which = np.repeat(np.arange(len(order)), counts[order])
        return np.unique(which[self._skipped(key[which], spot[at], merged[at])])

    def _skipped(self, key: np.ndarray, spot: np.ndarray, merged: np.ndarray) -> np.ndarray:
        """Where both pieces begin and what they become fix the candidate."""
        return mix(mix(key ^ spot) + merged.astype(np.uint64)) >> np.uint64(32) < self.limit

    def _merge(self, words: np.ndarray, key: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Pieces of each word in a row, where each word starts, and the merges by word.

        Each word has a key that draws its skips; without keys nothing is skipped.
        """
        table = self.vocabulary
        size = len(table.spelled)
        lengths = np.array([len(w) for w in words])
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        word = np.repeat(np.arange(len(words)), lengths)
        piece = table.letters[points]
        begin = np.arange(len(points)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        merges = []
        done = []
        while len(piece):
            rank, result = self._candidates(piece, word, begin, key)
            starts = np.nonzero(np.concatenate([[True], word[1:] != word[:-1]]))[0]
            sizes = np.diff(np.append(starts, len(word)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            open_words = best < NO_MERGE
            done.append((word[~open_words], begin[~open_words], piece[~open_words]))
            hit = open_words & (rank == best)
            # In a run of equal pieces every other pair merges, from the left.
            run = np.arange(len(hit)) - np.maximum.accumulate(np.where(hit, -1, np.arange(len(hit))))
            hit &= run % 2 == 1
            if key is None and self.limit:
                left = np.nonzero(hit)[0]
                merges.append((word[left], _spot(begin, left), result[left]))
            piece = np.where(hit, result, piece)
            stay = open_words & ~np.concatenate([[False], hit[:-1]])
            piece, word, begin = piece[stay], word[stay], begin[stay]
        word, begin, piece = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word * np.int64(lengths.max() + 1) + begin)
        if merges:
            merges = [np.concatenate(x) for x in zip(*merges, strict=True)]
            by_word = np.argsort(merges[0], kind="stable")
            merges = [x[by_word] for x in merges]
        return *self._with_bytes(word[order], piece[order], size, len(words)), tuple(merges)

    def _candidates(self, piece, word, begin, key) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each piece with the next; skipped ones have no rank."""
        rank, result = np.full(len(piece), NO_MERGE, dtype=np.int32), np.zeros(len(piece), dtype=np.int64)
        next_to = np.nonzero(word[:-1] == word[1:])[0]
        found = self.pairs.get_indexer((piece[next_to] << PAIR_BITS) | piece[next_to + 1])
        next_to, found = next_to[found >= 0], found[found >= 0]
        if key is not None:
            taken = ~self._skipped(key[word[next_to]], _spot(begin, next_to), self.vocabulary.merged[found])
            next_to, found = next_to[taken], found[taken]
        rank[next_to], result[next_to] = self.vocabulary.ranks[found], self.vocabulary.merged[found]
        return rank, result

    def _with_bytes(self, word, piece, size: int, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Spells characters without a piece in bytes."""
        points, which = np.unique(piece[piece >= size] - size, return_inverse=True)
        if len(points):
            text = [chr(p).encode("utf-8", "replace") for p in points]
            counts = np.ones(len(piece), dtype=np.int64)
            counts[piece >= size] = np.array([len(t) for t in text])[which]
            at = np.cumsum(counts) - counts
            unknown = np.nonzero(piece >= size)[0]
            piece, word = np.repeat(piece, counts), np.repeat(word, counts)
            for k in range(4):
                longer = np.array([len(t) > k for t in text])[which]
                values = np.array([t[k] if len(t) > k else 0 for t in text])[which]
                piece[at[unknown[longer]] + k] = self.vocabulary.byte_ids[values[longer]]
        return piece, np.searchsorted(word, np.arange(words))

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The texts that the piece numbers spell."""
        lengths = self.lengths[ids]
        data = self.bytes[_ranges(self.offsets[ids], lengths)].tobytes()
        ends = np.concatenate([[0], np.cumsum(lengths)])
        cuts = ends[np.append(starts, len(ids))]
        return [data[a + 1 : b].decode("utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def _spot(begin: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Where the pieces ``left`` and those after them begin in their words, as one number."""
    return (begin[left].astype(np.uint64) << np.uint64(32)) | begin[left + 1].astype(np.uint64)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of several ranges in a row."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


def default_vocabulary(folder: str | None = None) -> MergeVocabulary:
    """The public 32,000-piece vocabulary in ``folder``, by default that of TOKENIZER_DIR."""
    return MergeVocabulary.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
