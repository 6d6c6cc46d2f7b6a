"""Benchmark decontamination by winnowing, in built-in Spark expressions only.

A benchmark window is ``WINDOW`` consecutive words of an item (a shorter item is
one window).  Of the 5-word hashes inside a window the smallest is its anchor.
Sliding the same rule over a document keeps a third of its hashes, and still every
window that the document shares with an item has the same anchor in both.  Anchors
are joined first, as narrow rows; only documents with hits are read again, their
windows cut out around the hits and joined on the words themselves, so hash
collisions cannot add anything.

Up to ``BROADCAST_HITS`` hits are broadcast to the texts they lie in, which then stay
where they are; more are joined by a shuffle.  Other joins are left to Spark's own
size check.

Defined cases: a null or wordless text has no words and no hits; items without
words contain nothing; items without an item_id count for hits but are not listed;
documents without a doc_id keep their word count and have no hits, because nothing
identifies them.  Exact repeats of a row get the same result each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.storage import stored

WINDOW = 10
GRAM = 5

#: Hits of two numbers each; with their documents' ids they take at most about 50 MB.
BROADCAST_HITS = 1_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What lies between words: ASCII characters other than digits and letters.
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is evaluated once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; other letters keep their case."""
    ascii_only = F.octet_length(text) == F.length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), GAPS), "")


def _starts(words: Column, size: int) -> Column:
    """1-based starts of all runs of ``size`` words."""
    count = F.size(words) - (size - 1)
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _hashes(words: Column, size: int) -> Column:
    return F.transform(_starts(words, size), lambda i: F.xxhash64(F.slice(words, i, size)))


def _anchors(words: Column, window: int) -> Column:
    """Start (1-based) and hash of the anchor of every window of ``window`` words, each once."""
    size = min(GRAM, window)
    inside = window - size + 1

    def anchor_start(hashes: Column, i: Column) -> Column:
        return let(F.slice(hashes, i, inside), lambda near: F.array_position(near, F.array_min(near)).cast("int") + i - 1)

    def chosen(hashes: Column) -> Column:
        starts = F.array_distinct(F.transform(_starts(hashes, inside), lambda i: anchor_start(hashes, i)))
        return F.transform(starts, lambda at: F.struct(
            F.lit(window).alias("size"), at.alias("at"), F.get(hashes, at - 1).alias("hash")))

    return let(_hashes(words, size), chosen)


def _window_text(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id``, ``size``, ``window`` (its words), and its anchor's ``hash`` and ``offset``."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    sized = items.withColumn("size", F.least(F.size("words"), F.lit(WINDOW)))
    windows = sized.select("item_id", "size", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("size") + 1),
        lambda i: F.slice("words", i, F.col("size")))).alias("part"))
    anchor = F.coalesce(*(F.when(F.col("size") == n, F.get(_anchors(F.col("part"), n), F.lit(0))) for n in range(1, WINDOW + 1)))
    return windows.withColumn("anchor", anchor).select(
        "item_id", "size", F.array_join("part", " ").alias("window"),
        F.col("anchor.hash").alias("hash"), (F.col("anchor.at") - 1).alias("offset"))


def shared_windows(documents: DataFrame, windows: DataFrame, most_broadcast: int = BROADCAST_HITS) -> DataFrame:
    """``doc_id``, ``start``, ``size`` and ``window`` of every benchmark window inside a document."""
    sizes = [row.size for row in windows.select("size").distinct().collect()]  # at most WINDOW numbers
    if not sizes:
        return documents.select("doc_id", F.lit(0).alias("start"), F.lit(0).alias("size"), F.lit("").alias("window")).where("false")
    keys = stored(windows.select("size", "hash", "offset").distinct(), "benchmark-anchors")
    texts = documents.where("doc_id IS NOT NULL").select("doc_id", "text")
    anchors = texts.select("doc_id", F.explode(
        let(words_of(F.col("text")), lambda words: F.concat(*(_anchors(words, n) for n in sorted(sizes))))).alias("anchor"))
    hits = (
        anchors.select("doc_id", "anchor.*").join(keys, ["size", "hash"])
        .select("doc_id", F.struct((F.col("at") - F.col("offset")).alias("start"), "size").alias("hit"))
        .where("hit.start > 0").groupBy("doc_id").agg(F.collect_set("hit").alias("hits"))
    )
    hits = stored(hits, "anchor-hits")
    if (hits.agg(F.sum(F.size("hits"))).first()[0] or 0) <= most_broadcast:
        hits = F.broadcast(hits)
    cut = texts.join(hits, "doc_id").select("doc_id", F.explode(
        let(words_of(F.col("text")), lambda words: F.transform("hits", lambda hit: F.struct(
            hit["start"].alias("start"), hit["size"].alias("size"),
            _window_text(words, hit["start"], hit["size"]).alias("window"))))).alias("cut"))
    return cut.select("doc_id", "cut.*").join(windows.select("size", "window").distinct(), ["size", "window"], "left_semi")


def _covered(runs: Column) -> Column:
    """How many words lie inside at least one of the sorted runs (start, size)."""
    def step(state: Column, run: Column) -> Column:
        end = run["start"] + run["size"]
        new = F.greatest(end - F.greatest(state["end"], run["start"]), F.lit(0))
        return F.struct((state["words"] + new).alias("words"), F.greatest(state["end"], end).alias("end"))

    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(runs, start, step, lambda state: state["words"])


def contamination(documents: DataFrame, benchmark: DataFrame, most_broadcast: int = BROADCAST_HITS) -> DataFrame:
    """How much of each document occurs in the benchmark.

    Returns doc_id, ``n_words``, ``n_hit`` (words inside a shared window),
    ``items`` (ids of the items found) and ``contaminated``.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    shared = stored(shared_windows(documents, windows, most_broadcast), "shared-windows")
    hit = shared.groupBy("doc_id").agg(_covered(F.sort_array(F.collect_set(F.struct("start", "size")))).alias("n_hit"))
    items = (
        shared.select("doc_id", "size", "window").distinct()
        .join(windows.where("item_id IS NOT NULL").select("item_id", "size", "window").distinct(), ["size", "window"])
        .groupBy("doc_id").agg(F.collect_set("item_id").alias("items"))
    )
    found = hit.join(items, "doc_id", "left")
    counted = documents.select("doc_id", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<bigint>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Contamination of every document, with a digest of the sorted ids of the items found."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    ids = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), "contaminated")
