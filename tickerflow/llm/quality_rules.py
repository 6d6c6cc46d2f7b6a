"""Text quality rules by distribution divergence, in built-in Spark expressions only.

Base rules reject texts that are short or repeat themselves.  The others are compared with
references: how often each class of characters, and each of the commonest words, occurs in
their language.  A text whose Jensen-Shannon distance from a reference is too large is not
ordinary prose in that language: it lacks the small words, or is full of symbols, digits or
capitals.

1. One pass over all texts counts words and picks the ``COMMON`` commonest of each language.
2. A second pass counts everything the rules need, as narrow rows.
3. References are sums of those rows over all documents that the base rules pass.  Rows with
   the same counts are taken once, so that many copies of one text don't shift them.

Small samples stray from any reference, so a histogram is only compared from ``LEAST_WORDS``
words or ``LEAST_CHARACTERS`` characters on.  Languages with at least ``LEAST_DOCUMENTS``
documents, at most ``LANGUAGES`` of them, have references of their own; all other documents
are compared with references over the whole table.

Defined cases: a null text has no words and fails; a null language is an unknown one; rows
that repeat, or have no doc_id, are treated like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerflow.llm.decontamination import let
from tickerflow.llm.storage import stored

SPACE = r"\x20\x09-\x0D"
#: Removed one after the other; what each takes away is counted.  What is left are other letters.
CLASSES = {"small": r"[a-z]+", "capital": r"[A-Z]+", "digit": r"[0-9]+", "mark": r"[.,;:!?'\"()-]+", "symbol": r"[\x00-\x7F]+"}
SYMBOLS = r"[^#*$%&|<>]+"

COMMON = 30
LEAST_WORDS = 50
LEAST_CHARACTERS = 200
LEAST_DOCUMENTS = 100
LANGUAGES = 1000


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{SPACE}]+"), "")


def word_windows(words: Column) -> Column:
    """A hash of the three words from each word on; the last two windows are shorter."""
    windows = F.arrays_zip(words, F.slice(words, 2, F.size(words)), F.slice(words, 3, F.size(words)))
    return F.transform(windows, lambda window: F.xxhash64(window))


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur at least twice."""
    ordered = F.sort_array(F.transform(windows, lambda window, at: F.struct(window.alias("window"), at.alias("at"))))

    def places(rows: Column) -> Column:
        """Words of windows that have an equal neighbour once all are sorted."""
        same = F.filter(rows, lambda row, k: (row["window"] == F.get(rows, k + 1)["window"]) | (row["window"] == F.get(rows, k - 1)["window"]))
        return F.flatten(F.transform(same, lambda row: F.array(row["at"], row["at"] + 1, row["at"] + 2)))

    repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(repeats, F.size(F.array_distinct(let(ordered, places)))).otherwise(0).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def character_counts(letters: Column) -> Column:
    """Characters of each class in a text without white space; the last are letters beyond ASCII."""

    def step(rest: Column, patterns: list[str]) -> Column:
        if not patterns:
            return F.array(F.length(rest))
        return let(F.regexp_replace(rest, patterns[0], ""), lambda left: F.concat(
            F.array(F.length(rest) - F.length(left)), step(left, patterns[1:])))

    return step(letters, list(CLASSES.values()))


def common_counts(words: Column, places: Column) -> Column:
    """How often each common word occurs, from the places in the list that words have, and how many other words there are."""
    return F.concat(F.transform(F.sequence(F.lit(1), F.lit(COMMON)), lambda k: F.size(places) - F.size(F.array_remove(places, k))),
                    F.array(F.size(words) - F.size(places)))


def divergence(own: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two histograms of counts with the same bins."""

    def shares(counts: Column) -> Column:
        total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
        return let(total, lambda total: F.transform(counts, lambda n: F.try_divide(n, total)))

    def term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(shares(own), shares(reference), lambda p, q: (term(p, q) + term(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def _and_whole(counts: DataFrame) -> DataFrame:
    """Rows of each language, and again under the empty name that stands for the whole table."""
    return counts.withColumn("language", F.explode(F.array_distinct(F.array("language", F.lit("")))))


def common_words(documents: DataFrame) -> DataFrame:
    """``language`` and its commonest words without commas (``common``), most frequent first and joined by commas."""
    counts = documents.select("language", F.explode(words_of(F.col("text"))).alias("word")).groupBy("language", "word").count()
    counts = _and_whole(counts.where(~F.contains("word", F.lit(",")))).groupBy("language", "word").agg(F.sum("count").alias("count"))
    order = Window.partitionBy("language").orderBy(F.desc("count"), "word")
    best = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= COMMON)
    return best.groupBy("language").agg(F.array_join(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "word"))), lambda r: r["word"]), ",").alias("common"))


def _summed(rows: DataFrame, column: str) -> DataFrame:
    """Histograms of each language, added up bin by bin."""
    bins = rows.select("language", F.posexplode(column).alias("bin", "n")).groupBy("language", "bin").agg(F.sum("n").alias("n"))
    bins = _and_whole(bins).groupBy("language", "bin").agg(F.sum("n").alias("n"))
    return bins.groupBy("language").agg(F.transform(F.sort_array(F.collect_list(F.struct("bin", "n"))), lambda r: r["n"]).alias(f"{column}_reference"))


def rule_counts(documents: DataFrame) -> DataFrame:
    """The counts behind all rules, for every document."""
    sizes = documents.where("lang <> ''").groupBy("lang").count().where(F.col("count") >= LEAST_DOCUMENTS)
    known = [row.lang for row in sizes.orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()]
    language = F.when(F.col("lang").isin(known), F.col("lang")).otherwise("")
    texts = documents.select("doc_id", "text", language.alias("language"))
    common = stored(common_words(texts), "common-words")
    # At most LANGUAGES + 1 rows of COMMON words.
    split = texts.join(F.broadcast(common), "language", "left").select(
        "doc_id", "language", "text", words_of(F.col("text")).alias("words"), F.coalesce("common", F.lit("")).alias("common"))
    listed = split.select(
        "*", word_windows(F.col("words")).alias("windows"), F.array_join("words", "").alias("letters"),
        F.array_remove(F.transform("words", lambda word: F.find_in_set(word, F.col("common"))), 0).alias("places"))
    return listed.select(
        "doc_id", "language", F.size("words").cast("long").alias("n_words"), F.length("letters").cast("long").alias("word_chars"),
        F.length(F.regexp_replace("letters", SYMBOLS, "")).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"), repeated_words(F.col("windows")).alias("n_repeat_words"),
        character_counts(F.col("letters")).alias("classes"), common_counts(F.col("words"), F.col("places")).alias("common"))


def judge(documents: DataFrame, times_median: float = 2.5) -> DataFrame:
    """Counts of every document, its distances from both references, and whether it is ``kept``.

    ``documents`` has doc_id, text and lang.  A document goes if a base rule fails it, or if it
    is more than ``times_median`` as far from a reference as half the documents of its language
    are.  A distance is null where a text is too short for it.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = stored(rule_counts(documents).withColumn("base_failed", failed), "rule-counts")
    sample = counts.where("NOT base_failed").select("language", "classes", "common").distinct()
    references = stored(_summed(sample, "classes").join(_summed(sample, "common"), "language"), "language-references")
    measured = stored(
        counts.join(F.broadcast(references), "language", "left").select(
            "language", *(c for c in counts.columns if c not in ("language", "classes", "common")),
            F.when(F.col("n_words") >= LEAST_WORDS, divergence(F.col("common"), F.col("common_reference"))).alias("word_distance"),
            F.when(F.col("word_chars") >= LEAST_CHARACTERS, divergence(F.col("classes"), F.col("classes_reference"))).alias("character_distance")),
        "rule-distances")
    distances = ("word_distance", "character_distance")
    medians = measured.where("NOT base_failed").groupBy("language").agg(*(F.percentile_approx(c, 0.5).alias(f"{c}_median") for c in distances))
    far = [F.coalesce(F.col(c) > times_median * F.col(f"{c}_median"), F.lit(False)) for c in distances]
    return measured.join(F.broadcast(medians), "language", "left").withColumn(
        "kept", ~F.col("base_failed") & ~far[0] & ~far[1]).drop("language", *(f"{c}_median" for c in distances))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Apply all rules to the ``documents`` table."""
    return judge(spark.read.parquet(f"{root}/documents.parquet"))
