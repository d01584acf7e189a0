"""Benchmark contamination through a positional inverted index.

Everything here is DataFrame expressions, so it runs inside the engine.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.sources.sinks import cut_lineage

PHRASE_WORDS = 13
#: Phrases looked up in one pass over the index; their terms are broadcast.
PHRASES_PER_PASS = 200_000
#: Posting lists intersected for each phrase before the exact check.
LISTS = 2
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Lower-cased (A to Z) runs of ASCII letters, digits and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def benchmark_phrases(items: DataFrame, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """``(phrase, items)``: every run of 13 words of an item, or the whole item
    when it is shorter, with the ids of the items that hold it."""
    words = items.select(F.col(id_column).cast("string").alias("item"), words_of(F.col(text_column)).alias("w")).where("size(w) > 0")
    starts = F.expr(f"sequence(1, greatest(1, size(w) - {PHRASE_WORDS - 1}))")
    runs = words.select("item", F.transform(starts, lambda k: F.slice("w", k, PHRASE_WORDS)).alias("runs"))
    return runs.select("item", F.explode("runs").alias("phrase")).groupBy("phrase").agg(F.collect_set("item").alias("items"))


def postings(docs: DataFrame, terms: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(term, doc_id, position)`` of the given terms in all documents.

    ``terms (term)`` must fit a broadcast; callers pass bounded sets.  Words
    are matched where they are read, so only wanted postings are shuffled.
    """
    read = docs.select(F.col(id_column).alias("doc_id"), words_of(F.col(text_column)).alias("w"))
    return read.select("doc_id", F.posexplode_outer("w").alias("position", "term")).join(F.broadcast(terms), "term")


def rarest_terms(phrases: DataFrame, frequencies: DataFrame) -> DataFrame:
    """``(phrase_id, term, offset, lists)``: the rarest terms of each phrase.
    A phrase with a term that no document holds cannot occur and is left out."""
    terms = phrases.select("phrase_id", F.posexplode("phrase").alias("offset", "term")).join(frequencies, "term", "left")
    ranked = terms.groupBy("phrase_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("n", "offset", "term"))), 1, LISTS).alias("rarest"),
        F.count_if(F.col("n").isNull()).alias("absent"),
    )
    return ranked.where("absent = 0").select("phrase_id", F.size("rarest").alias("lists"), F.inline("rarest")).drop("n")


def _candidates(docs: DataFrame, phrases: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Places where the posting lists of a phrase's rarest terms agree."""
    terms = phrases.select(F.explode("phrase").alias("term")).distinct()
    frequencies = cut_lineage(postings(docs, terms, id_column, text_column).groupBy("term").agg(F.count("*").alias("n")))
    anchors = cut_lineage(rarest_terms(phrases, frequencies))
    index = cut_lineage(postings(docs, anchors.select("term").distinct(), id_column, text_column))
    return (
        index.join(F.broadcast(anchors), "term")
        .select("doc_id", "phrase_id", "lists", (F.col("position") - F.col("offset")).alias("start"))
        .where("start >= 0")
        .groupBy("doc_id", "phrase_id", "start", "lists")
        .agg(F.count("*").alias("agree"))
        .where("agree >= lists")
        .join(F.broadcast(phrases), "phrase_id")
        .select("doc_id", F.struct("start", "phrase", "items").alias("place"))
    )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    carry: list[str] | None = None,
) -> DataFrame:
    """Find every exact occurrence of a benchmark phrase.

    Returns ``(doc_id, n_words, n_hit, items, contaminated, source)``: the
    words of the document, those inside any occurrence, the sorted ids of the
    items found, and whether the hit words are a twentieth or more.
    ``source`` holds the columns named in ``carry`` as one struct.

    The positional index stores the postings of each phrase's rarest terms.
    Their lists, shifted by the term's place in the phrase, are intersected;
    the places left are compared with the document word by word.  A benchmark
    of any size is worked through in passes of bounded size.  Null and empty
    texts have no words and no hits; items without words match nothing.
    Documents without an id are searched like all others.
    """
    phrases = cut_lineage(benchmark_phrases(benchmark, item_column, text_column).withColumn("phrase_id", F.monotonically_increasing_id()))
    passes = -(-phrases.count() // PHRASES_PER_PASS)
    found = None
    for k in range(passes):
        some = phrases.where(F.pmod(F.xxhash64("phrase_id"), F.lit(passes)) == k) if passes > 1 else phrases
        places = _candidates(docs, some, id_column, text_column)
        found = places if found is None else found.unionByName(places)
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"),
        F.struct(*[F.col(c) for c in carry or [id_column]]).alias("source"),
    )
    if found is None:
        joined = texts.withColumn("places", F.expr("cast(array() as array<struct<start:int,phrase:array<string>,items:array<string>>>)"))
    else:
        places = found.groupBy(F.col("doc_id").alias("found_id")).agg(F.collect_list("place").alias("places"))
        joined = texts.join(places, F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    exact = F.filter("places", lambda p: F.slice("w", p["start"] + 1, F.size(p["phrase"])) == p["phrase"])
    inside = F.transform("hits", lambda p: F.sequence(p["start"], p["start"] + F.size(p["phrase"]) - 1))
    return (
        joined.withColumn("w", words_of(F.col("text")))
        .select("doc_id", F.size("w").cast("long").alias("n_words"), F.coalesce(exact, F.array()).alias("hits"), "source")
        .select(
            "doc_id", "n_words",
            F.size(F.array_distinct(F.flatten(inside))).cast("long").alias("n_hit"),
            F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda p: p["items"])))).alias("items"),
            "source",
        )
        .select("doc_id", "n_words", "n_hit", "items", F.expr("n_hit > 0 and 20 * n_hit >= n_words").alias("contaminated"), "source")
    )


def nearby_terms(
    docs: DataFrame, pairs: DataFrame, distance: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(doc_id, first, second, position, other)``: places where two terms of
    ``pairs (first, second)`` lie at most ``distance`` words apart, in any order.

    ``pairs`` must fit a broadcast.  Positions meet by stretches of the
    document, so a term that fills a document is never paired with itself all over.
    """
    terms = pairs.select(F.explode(F.array("first", "second")).alias("term")).distinct()
    index = cut_lineage(postings(docs, terms, id_column, text_column)).withColumn("stretch", F.expr(f"position div {distance + 1}"))
    left = index.join(F.broadcast(pairs.distinct()), index["term"] == pairs["first"]).select(
        "doc_id", "first", "second", "position", F.explode(F.expr("array(stretch - 1, stretch, stretch + 1)")).alias("stretch")
    )
    right = index.select("doc_id", F.col("term").alias("second"), F.col("position").alias("other"), "stretch")
    return left.join(right, ["doc_id", "second", "stretch"]).where(
        (F.abs(F.col("position") - F.col("other")) <= distance) & (F.col("position") != F.col("other"))
    ).select("doc_id", "first", "second", "position", "other")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlap of every document of ``documents`` with the texts of ``benchmark``."""
    found = benchmark_matches(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
