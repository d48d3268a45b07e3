"""Keeps documents that read like trusted text of their language.

A character model of four letters with interpolated modified Kneser-Ney
smoothing is counted over all trusted documents. Its counts stay in a table
sharded by n-gram. Documents are scored block by block: a block asks for the
n-grams that its texts hold, each once, a join answers from the shards, and
the answers meet the block's texts again. What moves is the texts once and a
short list per block, not one row per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import file_block, from_files, saved
from blotter.llm.word_arrays import text_chunks
from blotter.operators.joins import broadcast_if_small

ORDER = 4
LETTER_BITS = 64 // ORDER  # characters beyond the basic plane share codes
LEAST_UNSEEN = 6  # trusted documents that tell the spread of a language
BLOCK_ROWS = 4_000  # documents scored together


def fluent_documents(
    documents: DataFrame,
    trusted: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    quantile: float = 0.999,
) -> DataFrame:
    """Documents whose perplexity is within that of trusted text in their language.

    ``trusted`` holds the ids of the trusted documents in its first column.
    Returns ``id``, ``lang``, ``perplexity`` per character and ``limit``, the
    ``quantile`` for that language of trusted documents that the model has not
    seen: every fifth one is kept from it. Languages with under
    ``LEAST_UNSEEN`` of them, and documents of no language, are not judged:
    they stay, with a NULL limit, and so does everything without trusted text.
    Documents without text have no perplexity and are left out. Rows that repeat
    an id are scored each by itself. A block is a run of rows in one file, the
    same however a cluster splits the files; tables not read from files are
    written first.
    """
    marks = trusted.select(F.col(trusted.columns[0]).alias("id")).distinct()
    marks = marks.withColumn("counted", F.pmod(F.xxhash64("id"), F.lit(5)) > 0)
    texts = from_files(documents).select(
        file_block(BLOCK_ROWS).alias("block"), F.col(doc_id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text")
    ).where("text != ''")
    marks = broadcast_if_small(saved(marks, "trusted-ids"))
    asked = saved(
        texts.join(marks, "id", "left")
        .select("block", "text", F.coalesce("counted", F.lit(False)).alias("counted"))
        .mapInPandas(_asked_grams, "block long, gram long, count long"),
        "block-grams",
    )
    counts = asked.groupBy("gram").agg(F.sum("count").alias("count"))
    answers = asked.select("block", "gram").join(_log_probabilities(counts), "gram")
    answers = answers.withColumn("log_p", F.col("log_p").cast("float"))  # there are many, and each is added to others
    scored = (
        texts.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInPandas(lambda left, right: _score(left, right), "id long, lang string, perplexity double")
    )
    scored = saved(scored, "perplexities")
    of_trusted = scored.join(marks, "id")
    limits = of_trusted.where("not counted").groupBy("lang").agg(_limit(quantile).alias("limit"))
    return (
        scored.join(limits, "lang", "left")
        .where("limit is null or perplexity <= limit")
        .select("id", "lang", "perplexity", "limit")
    )


def _limit(quantile: float) -> Column:
    """The perplexity that a share ``quantile`` of such documents stays within.

    The larger of two estimates: the quantile of the values seen, and the bound
    for one more draw from a normal distribution, in logarithms. Few values show
    no far quantile, many show tails that are heavier than normal. The bound's
    Student quantile is expanded in powers of 1 / (n - 1).
    """
    n, logs = F.count("*"), F.log("perplexity")
    z, free = NormalDist().inv_cdf(quantile), F.greatest(n - 1, F.lit(1))
    student = (
        F.lit(z)
        + (z**3 + z) / (4 * free)
        + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * free**2)
        + (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / (384 * free**3)
    )
    bound = F.exp(F.avg(logs) + student * F.stddev_samp(logs) * F.sqrt(1 + 1 / n))
    seen = F.percentile_approx("perplexity", quantile, 10_000)
    return F.when(n >= LEAST_UNSEEN, F.greatest(seen, bound))


def _grams(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram ending at each character, and where each text starts."""
    start = "\n" * (ORDER - 1)
    joined = start + start.join(texts)
    letters = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32).astype(np.uint64)
    letters &= np.uint64((1 << LETTER_BITS) - 1)
    grams = letters[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        grams |= letters[ORDER - 1 - back : len(letters) - back] << np.uint64(LETTER_BITS * back)
    lengths = texts.str.len().to_numpy()
    starts = np.concatenate([[0], np.cumsum(lengths[:-1] + ORDER - 1)]).astype(np.int64)
    inside = np.ones(len(grams), dtype=bool)
    for gap in range(1, ORDER):
        inside[starts[1:] - gap] = False
    return grams[inside].view(np.int64), np.concatenate([[0], np.cumsum(lengths[:-1])]).astype(np.int64)


def _asked_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each n-gram of a block once, with its count in trusted texts."""
    held: dict[int, pd.Series] = {}
    for batch in batches:
        for block, rows in batch.groupby("block"):
            if block not in held and len(held) > 3:
                yield from map(_block_rows, held.items())
                held = {}
            for part in text_chunks(rows):
                for counted, same in part.groupby("counted"):
                    codes, grams = pd.factorize(_grams(same["text"])[0])
                    found = pd.Series(np.bincount(codes) * int(counted), index=grams)
                    held[block] = found.add(held[block], fill_value=0) if block in held else found
    yield from map(_block_rows, held.items())


def _block_rows(item: tuple[int, pd.Series]) -> pd.DataFrame:
    block, counts = item
    return pd.DataFrame({"block": block, "gram": counts.index, "count": counts.to_numpy().astype(np.int64)})


def _log_probabilities(counts: DataFrame) -> DataFrame:
    """``(gram, log_p)`` for every n-gram asked for, seen in trusted text or not.

    The longest n-grams use their counts; a shorter one counts the different
    letters seen before it. Each order takes off discounts estimated from how
    many n-grams were seen once to four times, and hands what it took to the
    next shorter order.
    """
    orders = {ORDER: saved(counts, "gram-counts")}
    for size in range(ORDER - 1, 0, -1):
        tail = F.col("gram").bitwiseAND(F.lit((1 << (LETTER_BITS * size)) - 1))
        seen = F.sum(F.when(F.col("count") > 0, 1).otherwise(0))
        orders[size] = saved(
            orders[size + 1].groupBy(tail.alias("gram")).agg(seen.alias("count")), f"gram-counts-{size}"
        )
    letters = max(1, orders[1].count())
    lower = None
    for size in range(1, ORDER + 1):
        table = orders[size].withColumn("context", F.shiftrightunsigned("gram", LETTER_BITS))
        first, second, third = _discounts(orders[size])
        taken = (
            F.when(F.col("count") == 0, 0.0)
            .when(F.col("count") == 1, first)
            .when(F.col("count") == 2, second)
            .otherwise(third)
        )
        contexts = table.groupBy("context").agg(F.sum("count").alias("total"), F.sum(taken).alias("taken"))
        known = table.join(contexts, "context")
        if lower is None:
            known = known.withColumn("shorter", F.lit(1.0 / letters))
        else:
            tail = F.col("gram").bitwiseAND(F.lit((1 << (LETTER_BITS * (size - 1))) - 1))
            known = known.withColumn("tail", tail).join(lower, "tail")
        lower = known.select(F.col("gram").alias("tail"), _interpolated(taken).alias("shorter"))
    return lower.select(F.col("tail").alias("gram"), F.log("shorter").alias("log_p"))


def _interpolated(taken: Column) -> Column:
    own = (F.col("count") - taken + F.col("taken") * F.col("shorter")) / F.col("total")
    return F.when(F.col("total") > 0, own).otherwise(F.col("shorter"))


def _discounts(table: DataFrame) -> tuple[float, float, float]:
    """What to take off counts of one, two and more."""
    having = [F.count_if(F.col("count") == k).alias(f"n{k}") for k in range(1, 5)]
    n1, n2, n3, n4 = (max(1, n) for n in table.select(*having).first())
    y = n1 / (n1 + 2 * n2)
    raw = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return tuple(min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw, start=1))


def _score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """Perplexity per character of a block's texts."""
    answers = answers.sort_values("gram")
    known, log_p = answers["gram"].to_numpy(), answers["log_p"].to_numpy(np.float64)
    out = []
    for part in text_chunks(texts):
        grams, starts = _grams(part["text"])
        codes, names = pd.factorize(grams)
        at = np.minimum(np.searchsorted(known, names), len(known) - 1)
        if not (known[at] == names).all():
            raise RuntimeError("the table's files changed between two reads")
        mean = np.add.reduceat(log_p[at][codes], starts) / part["text"].str.len().to_numpy()
        out.append(pd.DataFrame({"id": part["id"], "lang": part["lang"], "perplexity": np.exp(-mean)}))
    return pd.concat(out) if out else pd.DataFrame({"id": [], "lang": [], "perplexity": []})
