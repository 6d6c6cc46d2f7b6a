"""Toxicity scores from a weighted finite-state pattern grammar.

Words are read as symbols: insult, threat, target (a person spoken to or about),
negation, speech verb, or other.  Small transducers each rewrite that stream: one
marks what a negation weakens, one what is only reported speech, one what is
aimed at a target.  They are composed into a single transducer that runs over the
clauses in which an insult or threat occurs, so clauses are scored, not words.

The insults are learned: words that occur in toxic training texts far more often
than in clean ones, weighted by log odds.  A logistic regression over the events
of training texts that the word list has not seen turns them into a score.

Defined cases: null and empty texts have no events and get the score of such
texts; without usable labels every score is 0.5, or 0 if none are toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.storage import slices, stored
from tickerflow.llm.training import fit_logistic, fold, labelled_sample, predict_logistic

#: Symbols of the closed word classes, in English, German, French and Spanish.
WORD_CLASSES = {
    "threat": "kill kills killed killing hurt hurts hurting destroy destroys destroyed destroying beat beats beaten beating "
              "burn burns burned burning attack attacks attacked attacking strangle strangles strangled strangling "
              "töten töte tötet getötet umbringen umgebracht verletzen verletze verletzt tuer tue tuerai tué frapper frappe frapperai frappé "
              "détruire détruis détruirai détruit matar mato mata mataré golpear golpeo golpea golpearé destruir destruyo destruye destruiré",
    "target": "you your yourself he she they them du dich ihr euch sie tu toi vous ils elles tú usted ustedes ellos ellas",
    "negation": "not never no isn aren don nicht kein keine nie ne pas jamais nunca jamás",
    "speech": "said says wrote called quoted claims sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
SYMBOLS = {word: name for name, words in WORD_CLASSES.items() for word in words.split()}

INSULTS = ("insult", "aimed insult", "weak insult")
THREATS = ("threat", "aimed threat", "weak threat")
EVENTS = INSULTS + THREATS

Transducer = dict[tuple[str, str], tuple[str, str]]  # (state, read) -> (state, written); "" is the start

CLAUSE = re.compile(r"[^.!?;:\n]+")
WORD = re.compile(r"[^\W_]+")


def after(trigger: str, reach: int, rewrite: dict[str, str]) -> Transducer:
    """Rewrites symbols up to ``reach`` words after ``trigger``; others pass unchanged."""
    states = ["", *(f"{trigger}{k}" for k in range(reach, 0, -1))]
    table = {}
    for i, state in enumerate(states):
        following = states[i + 1] if 0 < i < reach else ""
        for symbol in ("other", *WORD_CLASSES, *EVENTS):
            table[state, symbol] = (following, rewrite.get(symbol, symbol) if state else symbol)
        table[state, trigger] = (states[1], trigger)
    return table


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``."""
    table = {}
    for (a, read), (a_next, middle) in first.items():
        for b in {state for state, _ in second}:
            b_next, written = second[b, middle]
            table[f"{a}/{b}".strip("/"), read] = (f"{a_next}/{b_next}".strip("/"), written)
    return table


def clause_grammar() -> Transducer:
    weak = {"insult": "weak insult", "threat": "weak threat"}
    negated, reported = after("negation", 3, weak), after("speech", 8, weak)
    aimed = after("target", 4, {"insult": "aimed insult", "threat": "aimed threat"})
    return compose(compose(negated, reported), aimed)


@dataclass(frozen=True)
class ToxicityModel:
    insults: dict[str, float]  # word -> log odds
    weights: np.ndarray


class Scanner:
    """Finds the events of a text: sums of word weights by event, then their counts."""

    def __init__(self, insults: dict[str, float]):
        self.insults, self.grammar = insults, clause_grammar()
        self.triggers = ahocorasick.Automaton()
        for word in {*insults, *WORD_CLASSES["threat"].split()}:
            self.triggers.add_word(word, len(word))
        self.triggers.make_automaton()

    def features(self, text: str | None) -> np.ndarray:
        sums, counts = dict.fromkeys(EVENTS, 0.0), dict.fromkeys(EVENTS, 0)
        text = (text or "").lower()
        searched = 0  # everything before this has been read
        for end, _ in self.triggers.iter(text):
            if end < searched:
                continue
            start = max(text.rfind(mark, searched, end) for mark in ".!?;:\n") + 1
            clause = CLAUSE.match(text, max(start, searched))
            searched = clause.end()
            state = ""
            for word in WORD.findall(clause[0]):
                symbol = "insult" if word in self.insults else SYMBOLS.get(word, "other")
                state, event = self.grammar[state, symbol]
                if event in counts:
                    sums[event] += self.insults.get(word, 1.0)
                    counts[event] += 1
        total = sum(sums.values())
        return np.log1p([*sums.values(), total, total / np.sqrt(1 + len(text) / 100)])


def _features(texts: DataFrame, insults: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(insults)
        for batch in batches:
            found = [scanner.features(text.as_py()).tolist() for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.float64()))], ["toxic", "x"])

    rows = texts.select(F.col("toxic").cast("double"), "text").mapInArrow(run, "toxic double, x array<double>").toPandas()
    return np.array(rows["x"].tolist()).reshape(len(rows), len(EVENTS) + 2), rows["toxic"].to_numpy(float)


def learn_insults(texts: DataFrame, evidence: float = 18.0) -> dict[str, float]:
    """Words of ``text`` that mark ``toxic`` = 1, with their log odds.

    A word counts once a text.  It needs a log-likelihood ratio of ``evidence``
    for being commoner in toxic texts, so it occurs in several of them: a bounded sample of
    ``texts`` bounds the words that reach the driver.
    """
    totals = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = (float(n or 0) for n in totals)
    if not toxic or not clean:
        return {}
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")))
    counts = texts.select("toxic", words.alias("word")).where("word <> ''").groupBy("word").agg(
        F.sum("toxic").cast("double").alias("k"), F.count("*").cast("double").alias("n"))
    share = toxic / (toxic + clean)

    def part(seen: str, expected: str):
        return F.expr(f"CASE WHEN {seen} > 0 THEN {seen} * ln({seen} / ({expected})) ELSE 0 END")

    ratio = 2 * (part("k", f"n * {share}D") + part("(n - k)", f"n * {1 - share}D"))
    odds = F.log((F.col("k") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("k") + 0.5) / (clean + 1))
    chosen = (
        counts.withColumns({"ratio": ratio, "odds": odds})
        .where((F.col("ratio") >= evidence) & (F.col("odds") > 2))
    )
    return {row.word: row.odds for row in chosen.select("word", "odds").collect()}


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on doc_id, ``text`` and ``toxic`` (0 or 1).

    Repeated texts count once.  Two thirds of the texts give the word list, the
    others the weights of events, which chance words in the list don't distort.
    """
    texts = labelled.groupBy("text").agg(F.max("toxic").alias("toxic"))
    texts = stored(texts.withColumn("part", F.pmod(F.xxhash64("text"), F.lit(3))), "toxicity-sample")
    insults = learn_insults(texts.where("part > 0"))
    x, y = _features(texts.where("part = 0"), insults)
    return ToxicityModel(learn_insults(texts) or insults, fit_logistic(x, y, ridge=0.1))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document's whole text."""
    shared = documents.sparkSession.sparkContext.broadcast((model.insults, model.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        insults, weights = shared.value
        scanner = Scanner(insults)
        for batch in batches:
            x = np.array([scanner.features(text.as_py()) for text in batch.column(1)]).reshape(batch.num_rows, -1)
            p = predict_logistic(weights, x) if batch.num_rows else np.empty(0)
            yield pa.record_batch([batch.column(0), pa.array(p)], ["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, score double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The rows of ``documents``, with all columns, whose text scores below ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast((model.insults, model.weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        insults, weights = shared.value
        scanner = Scanner(insults)
        for batch in slices(batches):
            x = np.array([scanner.features(text.as_py()) for text in batch.column("text")])
            yield batch.filter(pa.array(predict_logistic(weights, x) < threshold))

    return documents.mapInArrow(run, documents.schema)


def learn_from_tables(documents: DataFrame, labels: DataFrame, per_label: int = 10_000) -> ToxicityModel:
    """Train on about ``per_label`` toxic and as many clean labelled documents.

    Documents whose fold of three is 1 are never learned from.
    """
    usable = labels.where("toxic IN (0, 1)").where(fold("doc_id", 3) != 1).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(labelled_sample(usable, "toxic", per_label))  # at most about 2 * per_label rows
    return train(documents.where("text IS NOT NULL").select("doc_id", "text").join(chosen, "doc_id"))


def document_toxicity(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Score every document; a third of the documents is held out of training."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = learn_from_tables(documents, spark.read.parquet(f"{root}/labels.parquet"))
    return score(documents, model).select(
        "doc_id", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
