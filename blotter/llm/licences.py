"""Licence notices in documents, found by their rarest words.

Each notice is filed under the two words of its mandatory phrase that the
fewest documents hold. A document looks up only such words; where both stand
at the distance that the notice has, the phrase is checked word by word and
the whole notice is scored by how many of its words stand in place.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """A licence text with the phrase that must be there in full."""

    label: str
    text: str
    phrase: str
    base: bool = False

    def words(self) -> list[str]:
        return re.findall(WORD, self.text.lower())

    def span(self) -> tuple[int, int]:
        """Where the phrase starts and ends among the words."""
        words, phrase = self.words(), re.findall(WORD, self.phrase.lower())
        start = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        return start, start + len(phrase)


def base_notice(label: str, phrase: str) -> Notice:
    """A notice that is just its phrase; its places are counted."""
    return Notice(label, phrase, phrase, base=True)


NOTICES = [
    base_notice("mit", "mit license"),
    base_notice("apache", "apache license"),
    base_notice("gpl", "general public license"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Notice("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("bsd", "redistribution and use in source and binary forms", "source and binary forms"),
    Notice("reserved", "copyright all rights reserved", "all rights reserved"),
]


def scan_licences(
    documents: DataFrame, text: str = "text", notices: list[Notice] | None = None
) -> DataFrame:
    """``documents`` with a new last column ``licences``, in place of one of that name.

    Its fields: ``n_words``; ``n_base``, ``first_word`` and ``last_word`` (the
    places of the base phrases: how many, the first and the last start, counted
    from 0, NULL without any); ``base_labels`` and ``labels`` (distinct, sorted,
    joined by commas, empty without any); ``score``, the largest share of a
    found notice's words that stand in place, 0 without any. Words are runs of
    digits, a-z in either case and all characters beyond ASCII. A NULL text has
    no words.
    """
    notices = NOTICES if notices is None else notices
    held = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD), "")
    scanned = documents.select(F.struct(*(c for c in documents.columns if c != "licences")).alias("_row"), held.alias("_held"))
    filed = _filed_by_rarest_words(scanned, notices)
    if not filed:
        places = F.array().cast(PLACES)
    else:
        known = F.array(*(_notice_row(n, at, other) for n, at, other in filed))
        anchors = sorted({n.words()[at] for n, at, _ in filed})
        spots = F.array_compact(F.transform("_held", lambda w, i: F.when(w.isin(anchors), i)))
        places = F.flatten(F.transform(spots, lambda spot: _places_at(spot, known)))
    base = F.filter("_places", lambda p: p["base"])
    return (
        scanned.withColumn("_places", places)
        .withColumn("_base", base)
        .select(
            "_row.*",
            F.struct(
                F.size("_held").cast("long").alias("n_words"),
                F.size("_base").cast("long").alias("n_base"),
                F.array_min("_base.start").cast("long").alias("first_word"),
                F.array_max("_base.start").cast("long").alias("last_word"),
                _joined("_base.label").alias("base_labels"),
                _joined("_places.label").alias("labels"),
                F.coalesce(F.array_max("_places.share"), F.lit(0.0)).alias("score"),
            ).alias("licences"),
        )
    )


PLACES = "array<struct<label:string,start:int,base:boolean,share:double>>"


def _joined(labels: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _filed_by_rarest_words(scanned: DataFrame, notices: list[Notice]) -> list[tuple[Notice, int, int]]:
    """Each notice with the places of its phrase's two rarest words.

    Rarity is counted over all documents, for the words of phrases alone.
    """
    spans = {n: range(*n.span()) for n in notices}
    terms = sorted({n.words()[i] for n, span in spans.items() for i in span})
    if not terms:
        return []
    seen = F.explode(F.array_intersect("_held", F.array(*map(F.lit, terms)))).alias("term")
    counts = {r["term"]: r["count"] for r in scanned.select(seen).groupBy("term").count().collect()}
    ranked = {n: sorted(span, key=lambda i: (counts.get(n.words()[i], 0), i)) for n, span in spans.items()}
    return [(n, order[0], order[min(1, len(order) - 1)]) for n, order in ranked.items()]


def _notice_row(notice: Notice, at: int, other: int) -> Column:
    first, end = notice.span()
    return F.struct(
        F.lit(notice.label).alias("label"),
        F.lit(notice.base).alias("base"),
        F.array(*map(F.lit, notice.words())).alias("words"),
        F.lit(first).alias("first"),
        F.lit(end).alias("end"),
        F.lit(at).alias("at"),
        F.lit(other).alias("other"),
    )


def _places_at(spot: Column, known: Column) -> Column:
    """Notices whose rarest word stands at ``spot`` and whose phrase is complete."""

    def in_place(notice: Column, first: Column, end: Column) -> Column:
        start = spot - notice["at"]
        same = F.filter(
            F.sequence(first, end - 1),
            lambda i: F.get("_held", start + i) == F.get(notice["words"], i),
        )
        return F.size(same)

    def complete(notice: Column) -> Column:
        # The second word's place rules out most spots before the phrase is read.
        return (
            (F.get("_held", spot) == F.get(notice["words"], notice["at"]))
            & (
                F.get("_held", spot - notice["at"] + notice["other"])
                == F.get(notice["words"], notice["other"])
            )
            & (in_place(notice, notice["first"], notice["end"]) == notice["end"] - notice["first"])
        )

    return F.transform(
        F.filter(known, complete),
        lambda n: F.struct(
            n["label"].alias("label"),
            (spot - n["at"]).alias("start"),
            n["base"].alias("base"),
            (in_place(n, F.lit(0), F.size(n["words"])) / F.size(n["words"])).alias("share"),
        ),
    )
