"""Conversations rebuilt from the quotations in their messages.

A reply often repeats what it answers, with ``>`` before each line and one more
for each level of nesting. The quoted paragraphs are taken apart by level,
normalised and hashed, and looked up among the paragraphs that the messages of the
same conversation say themselves. The message quoted at the lowest level is the
one that is answered. Replies then follow what they answer, and their text is left
without the quotations.

A quoted paragraph belongs to the latest earlier message that says it; a quotation
of later or unknown text links nothing. Null and empty texts say and quote nothing. Messages
without a conversation or turn are never linked. If several rows share a turn,
they share the links found for any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.common import packed, stored, unpacked

_MARKS = r"^(?:[ \t]?>)+"
_ATTRIBUTION = r"^[ \t]*On .* wrote:[ \t]*$"

#: Turns of a conversation that are looked through together.
STRETCH = 256


def _level(line: Column) -> Column:
    return F.length(F.translate(F.regexp_extract(line, _MARKS, 0), " \t", ""))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), r"\r?\n", -1)


def unquoted(text: Column) -> Column:
    """A message's own lines: neither quoted nor announcing a quotation."""
    own = F.filter(_lines(text), lambda line: (_level(line) == 0) & ~line.rlike(_ATTRIBUTION))
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def _paragraphs(text: Column) -> Column:
    """Hashes of a text's paragraphs, without regard to case, line breaks and spacing."""
    plain = F.transform(F.split(text, r"\n[ \t]*\n"), lambda p: F.trim(F.regexp_replace(F.lower(p), r"\s+", " ")))
    return F.transform(F.filter(plain, lambda p: p != ""), lambda p: F.xxhash64(p))


def quoted_paragraphs(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, level, passage) for every quoted paragraph."""
    lines = messages.select("conv_id", "turn", _lines(F.col("text")).alias("lines"))
    levels = F.array_remove(F.array_distinct(F.transform("lines", _level)), 0)
    by_level = lines.select("conv_id", "turn", "lines", F.explode(levels).alias("level"))
    # Lines of other levels become blank, so they part paragraphs.
    same = F.transform("lines", lambda line: F.when(_level(line) == F.col("level"), F.regexp_replace(line, _MARKS, "")).otherwise(""))
    return by_level.select("conv_id", "turn", "level", F.explode(_paragraphs(F.array_join(same, "\n"))).alias("passage"))


def answered(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, parent, n_linked): the turn that each quoting message answers, and its known quotations.

    Turns are looked through in stretches, so that no task holds all of a passage that a long conversation repeats.
    """
    said = messages.select("conv_id", "turn", F.lit(0).alias("level"), F.explode(_paragraphs(unquoted(F.col("text")))).alias("passage"))
    told = said.unionByName(quoted_paragraphs(messages)).where(F.col("conv_id").isNotNull() & F.col("turn").isNotNull())
    told = stored(told.withColumn("stretch", F.floor(F.col("turn") / STRETCH)), "passages")
    said_in = F.max(F.when(F.col("level") == 0, F.col("turn")))
    place = ["conv_id", "passage", "stretch"]
    earlier = Window.partitionBy("conv_id", "passage").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = told.groupBy(*place).agg(said_in.alias("last")).select(*place, F.max("last").over(earlier).alias("before")).where("before IS NOT NULL")
    # A message's quotations come before its own words, which they can't repeat.
    within = Window.partitionBy(*place).orderBy("turn", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quoted = told.withColumn("within", said_in.over(within)).where("level > 0").join(before, place, "left")
    known = quoted.withColumn("said_in", F.coalesce("within", "before")).where("said_in IS NOT NULL")
    nearest = F.max(F.struct((-F.col("level")).alias("near"), "said_in"))
    return known.groupBy("conv_id", "turn").agg(nearest["said_in"].alias("parent"), F.count("*").alias("n_linked"))


def _roots(links: DataFrame) -> DataFrame:
    """(conv_id, turn, root, depth): follow the answers up, twice as far in each round, until every chain has ended.

    Only messages whose chain goes on are joined again.
    """
    found = stored(links.select("conv_id", "turn", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth"), F.lit(True).alias("moved")), "answers")
    while not found.where("moved").isEmpty():
        above = found.select("conv_id", F.col("turn").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        further = found.where("moved").join(above, ["conv_id", "root"], "left").select(
            "conv_id", "turn", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")
        )
        found = stored(further.unionByName(found.where("NOT moved")), "answers")
    return found.drop("moved")


def with_threads(messages: DataFrame) -> DataFrame:
    """Messages in reply order, their text without quotations.

    Adds ``parent_turn`` (null if nothing is answered), ``thread`` (the turn that
    the chain of answers starts from), ``depth`` (0 for that turn) and ``n_linked``.
    Within a conversation, threads follow each other and turns are in order, so
    every reply comes after what it answers.
    """
    links = stored(answered(messages.select("conv_id", "turn", "text")), "message-links")
    placed = links.join(_roots(links), ["conv_id", "turn"])
    joined = packed(messages, "conv_id", "turn", "text").join(placed, ["conv_id", "turn"], "left")
    none = F.lit(0).cast("long")
    threaded = unpacked(
        joined, text=unquoted(F.col("text")), parent_turn="parent", thread=F.coalesce("root", "turn"), depth=F.coalesce("depth", none), n_linked=F.coalesce("n_linked", none)
    )
    return threaded.orderBy("conv_id", "thread", "turn")
