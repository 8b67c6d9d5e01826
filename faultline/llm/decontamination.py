"""Benchmark passages in a corpus, found by a prefix-filtered join of word shingles.

A benchmark item is cut into windows of consecutive words. A document holds a
window if it holds all of the window's shingles (three words in a row) at their
places. The join looks for the shingle of each window that the corpus has least
often, its necessary prefix: where that is missing, the window is missing, and
frequent phrases are never joined. What is found is then checked shingle by
shingle over the whole window.

Everything is DataFrame functions. Texts are cut into words once to find the
benchmark's shingles; all later joins see only those occurrences.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.storage import materialize

#: Words of a shingle; a shorter window is one shingle.
SHINGLE = 3
#: Parts into which each shingle's occurrences are dealt where they meet the windows.
SHARES = 16
WORD_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ANY_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text: str) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, with only A-Z in lower case."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, WORD_GAP), "")


def shingle_at(words: str, place: Column, size: int) -> Column:
    """Hash of ``size`` words from a place on."""
    return F.xxhash64(*(F.get(words, place + i) for i in range(size)))


def item_windows(items: DataFrame, item: str, text: str, window: int) -> DataFrame:
    """The distinct windows of all items with the items that have them: window (its number), words, item."""
    words = items.select(F.col(item).alias("item"), plain_words(text).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window, F.lit(0))
    cut = words.select("item", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, window))).alias("words"))
    return cut.distinct().withColumn("window", F.xxhash64(F.array_join("words", " ")))


def window_shingles(windows: DataFrame) -> DataFrame:
    """Each window's shingles: window, n_words, size (of a shingle), place (in the window), shingle."""
    size = F.least(F.size("words"), F.lit(SHINGLE))
    places = windows.select("window", "words").distinct().select(
        "window", "words", F.size("words").alias("n_words"), size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("place")
    )
    by_size = [F.when(F.col("size") == n, shingle_at("words", F.col("place"), n)) for n in range(1, SHINGLE + 1)]
    return places.select("window", "n_words", "size", "place", F.coalesce(*by_size).alias("shingle"))


def shingle_occurrences(docs: DataFrame, shingles: DataFrame, size: int) -> DataFrame:
    """Where the documents have one of the shingles of ``size`` words: doc, length (in words), at, shingle."""
    words = docs.select("doc", plain_words("text").alias("words"))
    last = F.size("words") - size
    places = words.select("doc", "words", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    hashed = places.select("doc", F.size("words").alias("length"), "at", shingle_at("words", F.col("at"), size).alias("shingle"))
    return hashed.join(shingles.where(F.col("size") == size).select("shingle").distinct(), "shingle", "left_semi")


def mark_benchmark_passages(
    docs: DataFrame, items: DataFrame, window: int = 10, key: str = "doc_id", item: str = "item_id", text: str = "text"
) -> DataFrame:
    """What each document has of a benchmark: ``key``, n_words, n_hit, items.

    A window is ``window`` consecutive words of an item; an item of fewer words
    is one window. n_hit counts a document's words inside any occurrence of a
    window, items lists the ids of the items whose windows occur, as sorted
    strings. NULL and empty texts have no words and hit nothing; a NULL item id
    marks words but names no item. Repeated documents get a row each, repeated
    items count once. Other columns play no part.
    """
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text"))  # also tells texts under one key apart
    texts = docs.select(doc.alias("doc"), F.col(text).alias("text"))
    windows = materialize(item_windows(items, item, text, window), "windows")
    shingles = materialize(window_shingles(windows), "shingles")
    sizes = [x["size"] for x in shingles.select("size").distinct().collect()]  # SHINGLE numbers at most
    found = [shingle_occurrences(texts, shingles, n) for n in sizes or [SHINGLE]]
    found = materialize(reduce(DataFrame.unionByName, found), "occurrences")

    # A window that lacks a shingle in the whole corpus has no row with every count, and so no prefix.
    frequency = found.groupBy("shingle").agg(F.count("*").alias("n"))
    counted = shingles.join(frequency, "shingle", "left").groupBy("window", "n_words").agg(
        F.min_by(F.struct("shingle", "place"), F.struct("n", "place")).alias("rarest"), F.count_if(F.col("n").isNull()).alias("missing")
    )
    prefixes = counted.where("missing = 0").select("window", "n_words", "rarest.*")
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.col("n_words") <= F.col("length"))
    # A shingle that is frequent all the same has its occurrences dealt out over several tasks.
    dealt = found.withColumn("share", F.pmod("at", F.lit(SHARES)))
    prefixes = prefixes.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    candidates = dealt.join(prefixes, ["shingle", "share"]).where(fits).select("doc", "window", "n_words", start.alias("start")).distinct()

    # Every third shingle and the last one cover the window.
    covers = (F.col("place") % SHINGLE == 0) | (F.col("place") + F.col("size") == F.col("n_words"))
    parts = shingles.where(covers).select("window", "place", "shingle")
    n_parts = F.ceil(F.col("n_words") / SHINGLE)
    wanted = candidates.join(parts, "window").withColumn("at", F.col("start") + F.col("place"))
    hits = materialize(
        wanted.join(found, ["doc", "at", "shingle"], "left_semi")
        .groupBy("doc", "window", "start", "n_words")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") == n_parts),
        "hits",
    )
    covered = hits.select("doc", F.explode(F.sequence("start", F.col("start") + F.col("n_words") - 1)).alias("at")).distinct()
    covered = covered.groupBy("doc").agg(F.count("*").alias("n_hit"))
    named = hits.select("doc", "window").distinct().join(windows.select("window", F.col("item").cast("string").alias("item")), "window")
    named = named.groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items"))
    lengths = texts.select("doc", F.coalesce(F.regexp_count("text", F.lit(ANY_WORD)), F.lit(0)).cast("bigint").alias("n_words"))
    return lengths.join(covered, "doc", "left").join(named, "doc", "left").select(
        F.col("doc.key").alias(key),
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
