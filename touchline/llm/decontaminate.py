"""Benchmark passages in training texts, found through a positional inverted index.

Each benchmark item is cut into phrases of consecutive words. A phrase is looked
up through its rarest word: the index stores a posting for every place in the
corpus where such a word stands, together with the words around it. Offset by
the word's place in the phrase, the neighbourhood then shows whether the whole
phrase stands there, in order (an exact match) or at least close by (a proximity
match). Frequent words never fetch a posting list, and a phrase with a word that
the corpus lacks is dropped at once.

Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased.
Null texts and texts without words match nothing; an item shorter than the phrase
length is one phrase. Rows of either table may repeat.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import packed, row_key, stored, unpacked

_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words looked up in one pass over the corpus: the most rows ever broadcast, of 8 bytes each.
BLOCK = 500_000


def split_words(text: Column) -> Column:
    """Words of a text in their own spelling. Lower-casing a word later costs less than a whole text now."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _GAPS), "")


def _folded(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _term(word: Column) -> Column:
    # Full lower-casing is faster than A-Z alone and only merges more words; phrases are compared exactly later.
    return F.xxhash64(F.lower(word))


def phrases(items: DataFrame, length: int, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct phrases (an array of words) with the ids of their items."""
    words = F.split(_folded(F.array_join(split_words(F.col(text_col)), " ")), " ")
    listed = items.select(F.col(id_col).cast("string").alias("item"), split_words(F.col(text_col)).alias("raw"), words.alias("words"))
    listed = listed.where(F.size("raw") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    cut = listed.select("item", "words", F.explode(starts).alias("start")).select("item", F.slice("words", F.col("start"), length).alias("phrase"))
    return cut.groupBy("phrase").agg(F.collect_set("item").alias("items"))


def _blocks(terms: DataFrame) -> list[DataFrame]:
    """A table of distinct terms in blocks that are safe to broadcast."""
    count = -(-terms.count() // BLOCK)
    if count == 1:
        return [terms]
    # Twice the blocks leaves room for uneven hashing.
    return [terms.where(F.pmod("term", F.lit(2 * count)) == i) for i in range(2 * count)]


def _placed(docs: DataFrame, terms: DataFrame, *columns: Column) -> DataFrame:
    """Rows (term, columns) for every place in ``docs`` (key, words) where one of the terms stands."""
    placed = docs.select("key", "words", F.posexplode("words").alias("at", "word")).withColumn("term", _term(F.col("word")))
    parts = [placed.join(F.broadcast(block), "term").select("term", *columns) for block in _blocks(terms)]
    return reduce(DataFrame.unionByName, parts) if parts else placed.where(F.lit(False)).select("term", *columns)


def phrase_matches(docs: DataFrame, items: DataFrame, length: int = 10, near: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per phrase and place where it stands in a text.

    Columns: ``key`` (of the text's row, as ``row_key`` gives it), ``start`` (from
    0) and ``n`` in words, ``items`` and ``exact``. With ``near``, also places where
    all words of a phrase stand within ``length`` words of its rarest one.
    """
    wanted = stored(phrases(items, length), "phrases")
    texts = docs.select(row_key(docs, id_col, text_col).alias("key"), split_words(F.col(text_col)).alias("words"))
    parts = wanted.select("phrase", "items", F.posexplode("phrase").alias("offset", "word")).withColumn("term", _term(F.col("word")))
    frequency = _placed(texts, parts.select("term").distinct()).groupBy("term").count()
    frequency = stored(frequency, "term-counts")
    # The rarest word of each phrase; phrases with a word that no text has cannot occur.
    known = parts.join(frequency, "term", "left").groupBy("phrase").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "offset", "term")).alias("rarest"), F.first("items").alias("items")
    )
    sought = known.where(F.col("rarest.count") > 0).select(
        F.col("rarest.term").alias("term"),
        F.col("rarest.offset").alias("offset"),
        F.size("phrase").alias("n"),
        F.array_join(F.expr("slice(phrase, 1, rarest.offset)"), " ").alias("lead"),
        F.array_join(F.expr("slice(phrase, rarest.offset + 1, size(phrase))"), " ").alias("tail"),
        "items",
    )
    sought = stored(sought, "sought-phrases")
    reach = F.lit(length - 1)
    before = F.slice("words", F.greatest(F.col("at") + 1 - reach, F.lit(1)), F.least(F.col("at"), reach))
    after = F.slice("words", F.col("at") + 1, F.lit(length))
    index = _placed(
        texts, sought.select("term").distinct(), F.col("key"), F.col("at"), _folded(F.concat_ws(" ", before)).alias("before"), _folded(F.concat_ws(" ", after)).alias("after")
    )
    index = stored(index, "postings")
    met = index.join(sought, "term")
    exact = (F.col("lead") == "") | F.endswith(F.concat(F.lit(" "), "before"), F.concat(F.lit(" "), "lead"))
    exact = exact & F.startswith(F.concat("after", F.lit(" ")), F.concat("tail", F.lit(" ")))
    if near:
        around = F.split(F.concat_ws(" ", "before", "after"), " ")
        close = F.size(F.array_except(F.split(F.concat_ws(" ", F.nullif("lead", F.lit("")), "tail"), " "), around)) == 0
        met = met.where(exact | close)
    else:
        met = met.where(exact)
    start = F.when(exact, F.col("at") - F.col("offset")).otherwise(F.greatest(F.col("at") - reach, F.lit(0)))
    return met.select("key", start.alias("start"), "n", "items", exact.alias("exact"))


def contamination(docs: DataFrame, items: DataFrame, length: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside an exact match), ``hit_items`` (sorted ids) and ``near_items``:
    other items of which all words of a phrase stand close together, such as a passage with its words in another order."""
    hits = phrase_matches(docs, items, length, near=True, id_col=id_col, text_col=text_col)

    def ids(of: Column) -> Column:
        return F.array_distinct(F.flatten(F.collect_set(F.when(of, F.col("items")))))

    found = hits.groupBy("key").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.struct("start", (F.col("start") + F.col("n")).alias("end"))))).alias("places"),
        F.array_sort(ids(F.col("exact"))).alias("hit_items"),
        ids(~F.col("exact")).alias("close_items"),
    )
    # Matches overlap; each word counts once.
    merged = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
        lambda seen, p: F.struct(F.greatest(seen["end"], p["end"]).alias("end"), (seen["total"] + F.greatest(p["end"] - F.greatest(seen["end"], p["start"]), F.lit(0))).alias("total")),
    )
    found = found.select(F.col("key").alias("_key"), merged["total"].cast("long").alias("n_hit"), "hit_items", F.array_sort(F.array_except("close_items", "hit_items")).alias("near_items"))
    keyed = packed(docs, row_key(docs, id_col, text_col).alias("_key"), F.size(split_words(F.col(text_col))).cast("long").alias("n_words"))
    joined = keyed.join(found, "_key", "left")
    none = F.array().cast("array<string>")
    return unpacked(joined, n_words="n_words", n_hit=F.coalesce("n_hit", F.lit(0).cast("long")), hit_items=F.coalesce("hit_items", none), near_items=F.coalesce("near_items", none))
