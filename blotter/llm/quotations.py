"""Rebuilds conversations from messages that quote each other.

Quoted lines carry one ``>`` per level. What a message quotes is hashed level by
level, as a whole and line by line, and looked up among the messages that first
wrote those words. That gives each message the one it answers; the quotes
themselves are then no longer needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import saved
from blotter.llm.graph import connected_components
from blotter.llm.words import words

QUOTE = r"^((?:[ \t]*>)+)"
LEAST_WORDS = 3


def link_quotations(messages: DataFrame, thread: str, order: str, text: str = "text") -> DataFrame:
    """Messages without quotes, each with the one it answers, in reply order.

    ``thread`` is the mailbox or channel, ``order`` the number in which messages
    were sent there. Returns ``message`` (a struct of all input columns),
    ``own_text``, ``reply_to`` and ``conversation`` (the numbers of the answered
    message and of the first one of the conversation), sorted by thread,
    conversation and number. The answered message is the earliest one whose own
    words are quoted at the lowest level, by the longest passage found; a
    message that quotes nothing known starts a conversation. Passages under
    three words link nothing. A NULL text stays NULL; a message with a NULL
    thread or number stands alone. Rows that repeat both are one message.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    parsed = messages.select(
        F.struct("*").alias("message"),
        F.col(thread).alias("thread"),
        F.col(order).alias("sent"),
        F.col(text).isNull().alias("_empty"),
        F.transform(
            lines,
            lambda line: F.struct(
                F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 1), "[^>]", "")).alias("level"),
                F.regexp_replace(line, QUOTE, "").alias("text"),
            ),
        ).alias("lines"),
    )
    levels = F.array_sort(F.array_distinct("lines.level"))
    passages = parsed.where("thread is not null and sent is not null").select(
        "thread", "sent", "lines", F.explode(levels).alias("level")
    )
    same = F.transform(F.filter("lines", lambda x: x["level"] == F.col("level")), lambda x: x["text"])
    pieces = passages.select(
        "thread", "sent", "level", F.explode(_pieces(F.array_join(same, "\n"), same)).alias("piece")
    ).where(F.col("piece.size") >= LEAST_WORDS)
    pieces = saved(pieces.select("thread", "sent", "level", "piece.*").distinct(), "passages")

    first = pieces.where("level = 0").groupBy("thread", "hash").agg(F.min("sent").alias("reply_to"))
    best = F.max_by("reply_to", F.struct(-F.col("level"), "size", -F.col("reply_to")))
    replies = (
        pieces.where("level > 0")
        .join(first, ["thread", "hash"])
        .where("reply_to < sent")
        .groupBy("thread", "sent")
        .agg(best.alias("reply_to"))
    )
    replies = saved(replies, "replies")
    return _in_reply_order(parsed, replies)


def _pieces(whole: Column, lines: Column) -> Column:
    """Hash and length in words of a passage and of each of its lines."""

    def piece(text: Column) -> Column:
        held = words(text)
        return F.struct(F.xxhash64(held).alias("hash"), F.size(held).alias("size"))

    return F.array_distinct(F.concat(F.array(piece(whole)), F.transform(lines, piece)))


def _in_reply_order(parsed: DataFrame, replies: DataFrame) -> DataFrame:
    """Joins the links to their messages and names each conversation by its first number."""
    ids = (F.xxhash64("thread", "sent").alias("a"), F.xxhash64("thread", "reply_to").alias("b"))
    groups = connected_components(replies.select(*ids))
    linked = replies.select("thread", "sent").union(replies.select("thread", "reply_to")).distinct()
    members = linked.withColumn("id", F.xxhash64("thread", "sent")).join(groups, "id")
    starts = members.groupBy("component").agg(F.min("sent").alias("conversation"))
    named = members.join(starts, "component").select("thread", "sent", "conversation")
    own = F.array_join(
        F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["text"]), "\n"
    )
    return (
        parsed.join(replies, ["thread", "sent"], "left")
        .join(named, ["thread", "sent"], "left")
        .withColumn("conversation", F.coalesce("conversation", "sent"))
        .orderBy("thread", "conversation", "sent")
        .select("message", F.when(~F.col("_empty"), F.rtrim(own)).alias("own_text"), "reply_to", "conversation")
    )
