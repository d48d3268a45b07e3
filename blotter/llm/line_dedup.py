"""Removes lines that repeat across a corpus, also when slightly changed.

A few changed words leave most runs of five words in a line untouched. Each line
is filed under a few runs that its words' hashes pick, so two versions of one line
meet under a run they share, whatever their length. The lines of one run are
compared by edit distance, first with one of them, then with a few others. That
joins nearly all versions of a line to one family, in a number of comparisons
that grows with the lines. In the end only lines of different families are
compared with all others of the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import saved
from blotter.llm.graph import connected_components
from blotter.llm.words import SHINGLE_WORDS, words
from blotter.operators.joins import broadcast_if_small

RUNS = 8
# One changed word can hit every run of a line this short, but not both of its halves.
SHORT_LINE = 16
CHUNK = 200


def drop_repeated_lines(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_words: int = 3,
    similarity: float = 0.8,
) -> DataFrame:
    """``documents`` with one occurrence of each repeated line left in ``text``.

    Returns the same rows and columns plus a last one, ``dropped_lines``, which
    takes the place of an input column of that name. Lines are compared in lower
    case without punctuation. They are linked when those forms are equal, or when
    at least ``similarity`` of their words stay in an edit from one to the other
    and they share one of the runs they are filed under. Of each linked group the
    occurrence with the smallest id and line number stays. Lines under
    ``min_words`` words are left alone: headings and list marks repeat naturally.
    A NULL text or id keeps its row unchanged, and rows that repeat an id are
    treated alike.
    """
    keyed = documents.select(F.col(doc_id).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    places = saved(_filed_lines(keyed, min_words), "lines")
    lines = places.groupBy("line").agg(F.min(F.struct("doc", "pos")).alias("first"), F.count("*").alias("n"))
    lines = saved(lines, "distinct-lines")
    families = _similar_lines(keyed, places, lines, similarity)
    dropped = saved(_repeats(places, lines, families), "repeated-lines")

    columns = [c for c in documents.columns if c != "dropped_lines"]
    rows = documents.select(F.col(doc_id).alias("doc"), F.struct(*columns).alias("row"))
    # The list of drops grows with the corpus, so it is never sent to every executor.
    joined = rows.join(dropped.hint("merge"), "doc", "left")
    whole = F.col("row").getField(text)
    kept = F.array_join(F.filter(F.split(whole, "\n"), lambda _, i: ~F.array_contains("dropped", i)), "\n")
    left = F.when(F.col("dropped").isNull(), whole).otherwise(kept)
    return joined.select(
        *((left if c == text else F.col("row").getField(c)).alias(c) for c in columns),
        F.coalesce(F.size("dropped"), F.lit(0)).alias("dropped_lines"),
    )


def _filed_lines(documents: DataFrame, min_words: int) -> DataFrame:
    """Every line long enough, by place, with the hash of its words and the runs it is filed under."""
    # Hashed before they become rows: a filter on rows would make Spark split each line twice.
    hashed = F.transform(F.split("text", "\n"), lambda line: F.transform(words(line), lambda w: F.xxhash64(w)))
    hashed = documents.select("doc", F.posexplode(hashed).alias("pos", "words")).where(F.size("words") >= min_words)
    return hashed.select("doc", "pos", F.xxhash64("words").alias("line"), _runs().alias("runs"))


def _runs() -> Column:
    """Hashes of the runs of five words that begin at a line's smallest word hashes.

    Short lines add their halves.
    """
    size = F.size("words")
    anchors = F.slice(F.sort_array(F.array_distinct("words")), 1, RUNS)
    last = size - SHINGLE_WORDS
    starts = F.transform(anchors, lambda word: F.least(F.array_position("words", word).cast("int") - 1, last))
    # Word by word, since a slice would copy the whole line for each run.
    begun = F.transform(starts, lambda at: F.xxhash64(*(F.get("words", at + k) for k in range(SHINGLE_WORDS))))

    # A line with one word more has the same half when it rounds down from one word less.
    halves = []
    for half in (F.floor(size / 2), F.floor((size - 1) / 2)):
        half = half.cast("int")
        halves += [F.xxhash64(F.lit(1), F.slice("words", 1, half)), F.xxhash64(F.lit(2), F.slice("words", -half, half))]
    ends = F.array_distinct(F.array(*halves))
    return F.when(size < SHINGLE_WORDS, F.array().cast("array<bigint>")).when(
        size < SHORT_LINE, F.array_union(begun, ends)
    ).otherwise(F.array_distinct(begun))


def _similar_lines(documents: DataFrame, places: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """The family, as ``(line, family)``, of each line that is linked to one of nearly the same wording."""
    filed = places.select("line", F.explode("runs").alias("run"))
    shared = filed.groupBy("run").agg(F.min("line").alias("first"), F.max("line").alias("last"))
    shared = saved(shared.where("first != last").select("run", F.col("first").alias("b")), "shared-runs")
    members = saved(filed.join(broadcast_if_small(shared), "run").distinct(), "lines-by-run")
    forms = saved(_line_forms(documents, lines, members.select("line").distinct()), "line-forms")

    firsts = members.where("line != b").select(F.col("line").alias("a"), "b").distinct()
    alike = _compared(firsts, forms, similarity).where("alike").select("a", "b")
    families = saved(connected_components(alike).toDF("line", "family"), "line-families")
    for everywhere in (False, True):
        apart = saved(_lines_apart(members, families).join(forms, "line"), "lines-apart")
        families = _merged(families, _links_between_families(apart, similarity, everywhere))
    return families


def _lines_apart(members: DataFrame, families: DataFrame) -> DataFrame:
    """The lines of runs that hold several families, dealt to chunks; a line without links is its own family."""
    named = members.join(families, "line", "left").select("run", "line", F.coalesce("family", "line").alias("family"))
    runs = named.groupBy("run").agg(
        F.min("family").alias("least"), F.max("family").alias("most"), F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks")
    )
    apart = named.join(runs.where("least != most").drop("most"), "run")
    return apart.withColumn("chunk", F.pmod(F.xxhash64("line"), F.col("chunks")).cast("int"))


def _links_between_families(apart: DataFrame, similarity: float, everywhere: bool) -> DataFrame:
    """Links (a, b) between families that have lines of nearly the same wording in one run.

    Lines meet those of their own chunk, where each family takes one link, or,
    ``everywhere``, those of the whole run, where it takes all. A family asks those
    with a smaller number. That is the smallest of their lines, so it is mostly the
    few that ask the many.
    """
    asking = apart.where("family != least").withColumnsRenamed({"family": "a", "form": "_form"})
    if everywhere:
        asking = asking.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    # Whole families meet first, so that lines of one large family never go through each other.
    # Dealt out by chunk for the grouping already, as the join needs them.
    asked = apart.select("run", "chunk", F.col("family").alias("b"), "form").repartition("run", "chunk")
    asked = asked.groupBy("run", "chunk", "b").agg(F.collect_list("form").alias("forms"))
    met = asking.select("run", "chunk", "a", "_form").join(asked, ["run", "chunk"]).where("b < a")
    met = met.withColumn("_other", F.explode("forms")).where(_alike(F.col("_form"), F.col("_other"), similarity))
    if not everywhere:
        met = met.groupBy("run", "chunk", "a").agg(F.min("b").alias("b"))
    return met.select("a", "b").distinct()


def _merged(families: DataFrame, links: DataFrame) -> DataFrame:
    """``families`` with those that the links (a, b) connect made one."""
    wider = saved(connected_components(links).toDF("family", "wider"), "wider-families")
    grown = families.join(broadcast_if_small(wider), "family", "left").select("line", F.coalesce("wider", "family").alias("family"))
    # What the links name beyond known families are lines that had no link before.
    new = wider.join(families.select("family").distinct(), "family", "left_anti").toDF("line", "family")
    return saved(grown.unionAll(new), "line-families")


def _compared(pairs: DataFrame, forms: DataFrame, similarity: float) -> DataFrame:
    """``pairs`` of lines a and b with a flag for nearly the same wording."""
    return (
        pairs.join(forms.toDF("a", "_form"), "a")
        .join(forms.toDF("b", "_other"), "b")
        .withColumn("alike", _alike(F.col("_form"), F.col("_other"), similarity))
        .drop("_form", "_other")
    )


def _alike(a: Column, b: Column, similarity: float) -> Column:
    """Whether the edit distance of two forms is small against the longer one.

    An edit changes the length by at most one and at most two marks, so most
    unlike lines are told apart without looking at their words.
    """
    allowed = F.floor(F.greatest(a["size"], b["size"]) * (1 - similarity) + 1e-9).cast("int")
    marks = F.bit_count(a["marks"].bitwiseXOR(b["marks"]))
    near = (F.abs(a["size"] - b["size"]) <= allowed) & (marks <= 2 * allowed)
    return F.when(near, F.call_function("levenshtein", a["text"], b["text"], allowed) >= 0).otherwise(False)


def _form(numbers: str) -> Column:
    """The compared form of a line whose words are given as small numbers.

    ``text`` has one character for each word, so that edits count in words, and
    ``size`` is its length. ``marks`` are 64 bits; each word flips one of them.
    """
    spelled = F.array_join(F.transform(numbers, lambda n: F.lpad(F.hex(n), 4, "0")), "")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    # A shift looks only at the last six bits of the number.
    marks = F.aggregate(numbers, none, lambda m, n: m.bitwiseXOR(F.call_function("shiftleft", one, n)))
    return F.struct(
        F.decode(F.unhex(spelled), "UTF-16BE").alias("text"), F.size(numbers).alias("size"), marks.alias("marks")
    )


def _line_forms(documents: DataFrame, lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """The compared form of the wanted lines, read where each occurs first."""
    at = lines.join(wanted, "line", "left_semi").select("first.doc", F.struct("first.pos", "line").alias("at"))
    by_doc = saved(at.groupBy("doc").agg(F.collect_list("at").alias("at")), "wanted-lines")
    split = documents.join(broadcast_if_small(by_doc), "doc").withColumn("lines", F.split("text", "\n"))
    found = split.select(F.explode("at").alias("at"), "lines").select(
        "at.line", F.transform(words(F.get("lines", F.col("at.pos"))), _number).alias("numbers")
    )
    return found.select("line", _form("numbers").alias("form")).dropDuplicates(["line"])


def _number(word: Column) -> Column:
    """A number for a word that stands for a character of its own."""
    return (F.pmod(F.xxhash64(word), F.lit(0xD000)) + 1).cast("int")


def _repeats(places: DataFrame, lines: DataFrame, families: DataFrame) -> DataFrame:
    """Line numbers to drop per document."""
    linked = saved(lines.join(families, "line"), "linked-lines")
    keepers = linked.groupBy("family").agg(F.min("first").alias("keeper"))
    alone = lines.where("n > 1").join(families, "line", "left_anti").select("line", F.col("first").alias("keeper"))
    rule = linked.join(broadcast_if_small(keepers), "family").select("line", "keeper").unionAll(alone)
    rule = saved(rule, "kept-places")
    return (
        places.select("doc", "pos", "line")
        .join(broadcast_if_small(rule), "line")
        .where("not (doc <=> keeper.doc and pos <=> keeper.pos)")
        .groupBy("doc")
        .agg(F.collect_set("pos").alias("dropped"))
    )
