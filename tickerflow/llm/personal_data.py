"""Personal data: rules for certain finds, boosted trees for what looks like them.

Base spans come from exact rules for e-mail addresses, IP addresses, payment cards
and phone numbers.  Looser generators propose more, overlapping spans: phone numbers
without a plus sign, cards inside lists of numbers, addresses spelled with "at" and "dot".
Gradient-boosted trees score those from their format and context.

The trees learn from the rules' own finds, disguised the way real misses look, against
everything else that the generators propose.  Among that may be any number of real misses.
Both sides therefore weigh the same, and a kind's threshold, calibrated on held-out texts,
only rules out what the generators propose far more often than disguised finds look like
it.  A format is added however common it is.  Base spans always stay.

Defined cases: a null text counts as empty; without finds to learn from nothing is
added to the base spans.  Positions count code points, ends are exclusive.  All texts are
learned from and split by a hash, so results don't depend on how a table is partitioned.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.storage import slices, stored
from tickerflow.session import run_folder

#: Proposals of a text that are scored at a time.
PROPOSALS = 10_000

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive and anchored before a number, so that long runs of digits are read once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

NUMBER = re.compile(r"[+(]?[0-9][\x20().0-9/-]{5,}[0-9]")
DIGITS = re.compile(r"[0-9]+")
#: Fewest and most digits of the kinds that are numbers.  An IP address needs no second look: its rule misses none.
DIGIT_COUNTS = {"card": (13, 19), "phone": (7, 15)}
SPELLED = re.compile(r"[\w.+-]{1,64}\s?(?:\(at\)|\[at\]|\bat\b|@)\s?[\w-]{1,64}(?:\s?(?:\(dot\)|\[dot\]|\bdot\b)\s?[\w-]{2,24})+")
SPELLED_HINT = re.compile(r"\bdot\b")

#: Words that announce a kind of personal data, in the languages of the corpus.
CUES = {
    "email": re.compile(r"mail|contact|kontakt|correo|courriel|write to"),
    "ip": re.compile(r"\bip\b|host|server|address|adresse"),
    "card": re.compile(r"card|visa|credit|karte|carte|tarjeta|payment"),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|ruf|móvil|portable"),
}


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * d - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    at, free = text.find("@"), 0
    while at >= 0:
        local = at - free - len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if local else None
        if domain:
            yield "email", at - local, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_spans(text: str) -> list[Span]:
    """Certain finds, by kind and then start; per kind leftmost and without overlaps."""
    spans = list(_emails(text))
    for m in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


def proposals(text: str) -> Iterator[tuple[Span, int]]:
    """Spans that may be personal data, and where the list that each is part of begins.

    They overlap, and kinds can share a span.

    Within a run of numbers, however long, these are all stretches of whole neighbouring
    groups with as many digits as a kind has: at most 19 begin at each group.  A card's
    check digit must be right.
    """
    for m in NUMBER.finditer(text):
        groups = [g.span() for g in DIGITS.finditer(text, *m.span())]
        for i, (start, _) in enumerate(groups):
            first, digits = start - (start > m.start() and text[start - 1] in "+("), ""
            for low, end in groups[i:i + 19]:
                digits += text[low:min(end, low + 20)]
                if len(digits) > 19:
                    break
                for kind, (least, most) in DIGIT_COUNTS.items():
                    if least <= len(digits) <= most and (kind != "card" or passes_luhn(digits)):
                        yield (kind, first, end), m.start()
    if SPELLED_HINT.search(text):
        for m in SPELLED.finditer(text):
            yield ("email", *m.span()), m.start()


def disguised(kind: str, found: str) -> list[str]:
    """A certain find in forms that its rule misses, or that stand in a list."""
    if kind == "phone":
        bare = found.lstrip("+")
        return [bare, f"{bare} {bare}"]
    if kind == "card":
        return [found, f"{found} {found}"]
    if kind == "email":
        name, _, site = found.rpartition("@")
        return [f"{name} at {site.replace('.', ' dot ')}"]
    return []


def examples(text: str) -> Iterator[tuple[Span, bool, list[float]]]:
    """Proposals to learn from, whether each is a disguised find, and what the trees see of it."""
    base = base_spans(text)
    taken = _marked(text, base)
    for span, lead in proposals(text):
        if not _overlaps(span, taken):
            yield span, False, describe(text, span, lead)
    for kind, start, end in base:
        before, after = text[max(0, start - 40):start], text[end:end + 10]
        for own in disguised(kind, text[start:end]):
            made, size = before + own + after, len(own)
            finds = {(kind, len(before), len(before) + size)}
            if kind != "email" and len(own) > 2 * len(text[start:end].lstrip("+")):
                finds = {(kind, len(before), len(before) + size // 2), (kind, len(before) + size // 2 + 1, len(before) + size)}
            for span, lead in proposals(made):
                if span[1] < len(before) + size and span[2] > len(before):
                    yield span, span in finds, describe(made, span, lead)


def describe(text: str, span: Span, lead: int) -> list[float]:
    """Format and context of a span, without what decides a base rule; a cue stands before ``lead``."""
    kind, start, end = span
    own = text[start:end].lstrip("+")
    groups = [len(g) for g in re.findall(r"[0-9]+", own)] or [0]
    return [
        *(float(kind == k) for k in KINDS), len(own), sum(groups), len(groups), max(groups), min(groups), groups[0], groups[-1],
        *(own.count(c) for c in " -.(/"), bool(CUES[kind].search(text[max(0, lead - 30):lead].lower())),
        text[start - 1:start].isalnum(), text[end:end + 1].isalnum(),
    ]


Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees (feature, threshold, left, right, value of each node) and a threshold for each kind."""

    trees: list[Tree] = field(default_factory=list)
    thresholds: dict[str, float] = field(default_factory=dict)

    def margins(self, x: np.ndarray) -> np.ndarray:
        total = np.zeros(len(x))
        for feature, threshold, left, right, value in self.trees:
            at = np.zeros(len(x), int)
            while (inner := left[at] >= 0).any():
                below = x[np.arange(len(x)), feature[at]] <= threshold[at]
                at = np.where(inner, np.where(below, left[at], right[at]), at)
            total += value[at]
        return total

    def added_spans(self, text: str, base: list[Span]) -> list[Span]:
        """Proposals above their threshold, best first, that overlap neither each other nor a base span.

        Of equal scores the longer span goes first.
        """
        taken = _marked(text, base)
        likely = []
        for part in batched(proposals(text) if self.thresholds else (), PROPOSALS):
            free = [(s, lead) for s, lead in part if s[0] in self.thresholds and not _overlaps(s, taken)]
            if free:
                scores = self.margins(np.array([describe(text, s, lead) for s, lead in free], float))
                likely += [(-score, s[1] - s[2], s) for (s, _), score in zip(free, scores.tolist()) if score >= self.thresholds[s[0]]]
        chosen = []
        for _, _, span in sorted(likely):
            if not _overlaps(span, taken):
                chosen.append(span)
                taken[span[1]:span[2]] = b"\1" * (span[2] - span[1])
        return chosen


def _marked(text: str, spans: list[Span]) -> bytearray:
    """One byte for each character, 1 inside the spans."""
    marks = bytearray(len(text))
    for _, start, end in spans:
        marks[start:end] = b"\1" * (end - start)
    return marks


def _overlaps(span: Span, taken: bytearray) -> bool:
    return taken.find(1, span[1], span[2]) >= 0


def _sorted(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def find_spans(text: str | None, model: SpanModel) -> tuple[list[Span], list[Span]]:
    """Base spans, and those together with the added ones."""
    base = base_spans(text or "")
    return base, _sorted(base + model.added_spans(text or "", base))


def _read_trees(spark: SparkSession, path: str, weights: list[float]) -> list[Tree]:
    """The nodes of a stored ensemble; a few hundred, bounded by its depth and size."""
    nodes = spark.read.parquet(f"{path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.leftChild", "nodeData.rightChild",
        F.col("nodeData.split.featureIndex").alias("feature"),
        F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold")).toPandas()
    trees = []
    for tree, own in nodes.sort_values(["treeID", "id"]).groupby("treeID"):
        trees.append((own["feature"].clip(lower=0).to_numpy(int), own["threshold"].fillna(0).to_numpy(float),
                      own["leftChild"].to_numpy(int), own["rightChild"].to_numpy(int), weights[tree] * own["prediction"].to_numpy(float)))
    return trees


def example_counts(documents: DataFrame) -> DataFrame:
    """``kind``, ``certain``, ``x``, ``held`` and ``n``: how often each form occurs in all texts, copies counted once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, *keys in zip(*batch.columns):
                for i, part in enumerate(batched(examples(text.as_py()), PROPOSALS)):
                    found = Counter((span[0], float(sure), tuple(map(float, x))) for span, sure, x in part)
                    kinds, sure, x = zip(*found)
                    yield pa.record_batch(
                        [*(pa.array([k.as_py()] * len(found), pa.int64()) for k in keys), pa.array([i] * len(found), pa.int32()), pa.array(kinds),
                         pa.array(sure), pa.array(x, pa.list_(pa.float64())), pa.array(found.values(), pa.int64())],
                        ["text_key", "draw", "part", "kind", "certain", "x", "n"])

    keyed = documents.select("text", F.xxhash64("text"), F.xxhash64(F.lit("held"), "text"))
    found = keyed.mapInArrow(run, "text_key bigint, draw bigint, part int, kind string, certain double, x array<double>, n bigint")
    # Copies of a text give equal rows, which are small, so the texts themselves need no shuffle.
    return found.distinct().groupBy("kind", "certain", "x", (F.pmod("draw", F.lit(3)) == 0).alias("held")).agg(F.sum("n").alias("n"))


def train(documents: DataFrame, tolerance: float = 3.0) -> SpanModel:
    """Fit on the proposals in all texts; those of every third text, chosen by a hash, calibrate the thresholds.

    A threshold admits what is proposed up to ``tolerance`` times as often as disguised finds look like it.
    """
    spark = documents.sparkSession
    forms = stored(example_counts(documents), "span-forms")
    # Both sides of a kind weigh the same, however common either is.
    totals = forms.groupBy("kind", "certain", "held").agg(F.sum("n").alias("total"), F.count("*").alias("forms")).toPandas()
    fitted = totals[~totals["held"]]
    if fitted["certain"].nunique() < 2:
        return SpanModel()
    size = int(fitted["forms"].sum())
    weights = F.broadcast(spark.createDataFrame(fitted[["kind", "certain", "total"]]))
    # Rows in a fixed order give the same trees however the table is partitioned.
    table = (forms.where("NOT held").join(weights, ["kind", "certain"]).repartition(1 + size // 200_000, "x")
             .sortWithinPartitions("kind", "certain", "x")
             .select("certain", (F.col("n") / F.col("total")).alias("n"), array_to_vector("x").alias("features")))
    # With fewer bins Spark would choose the places to cut from a part of the rows.
    ensemble = GBTClassifier(labelCol="certain", weightCol="n", maxIter=10, maxDepth=4, minInstancesPerNode=1, seed=0,
                             maxBins=max(32, isqrt(size) + 1)).fit(table)
    path = run_folder(spark, "span-model")
    ensemble.save(path)
    model = SpanModel(_read_trees(spark, path, ensemble.treeWeights))
    return SpanModel(model.trees, _thresholds(forms.where("held"), model, tolerance))


def _thresholds(forms: DataFrame, model: SpanModel, tolerance: float) -> dict[str, float]:
    """For each kind with finds, the score above which they outweigh the other proposals most."""
    shared = forms.sparkSession.sparkContext.broadcast(model.trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SpanModel(shared.value)
        for batch in batches:
            if batch.num_rows:
                scores = own.margins(np.stack(batch.column(3).to_numpy(zero_copy_only=False)))
                yield pa.record_batch([*batch.columns[:3], pa.array(scores)], ["kind", "certain", "n", "score"])

    scored = forms.select("kind", "certain", "n", "x").mapInArrow(run, "kind string, certain double, n bigint, score double")
    # Small trees give few different scores.
    counts = scored.groupBy("kind", "certain", "score").agg(F.sum("n").alias("n")).toPandas().sort_values(["kind", "certain", "score"])
    counts["n"] = counts["n"] / counts.groupby(["kind", "certain"])["n"].transform("sum")
    thresholds = {}
    for kind, own in counts.groupby("kind"):
        if own["certain"].any():
            gain = (own["n"] * np.where(own["certain"] > 0, tolerance, -1)).groupby(own["score"]).sum()
            thresholds[kind] = float(gain.sort_index(ascending=False).cumsum().idxmax())
    return thresholds


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id``, ``base`` and ``spans`` (arrays of kind, start, end) of every document's whole text."""
    shared = documents.sparkSession.sparkContext.broadcast((model.trees, model.thresholds))
    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    kind_start_end = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SpanModel(*shared.value)
        for batch in batches:
            found = [find_spans(text.as_py(), own) for text in batch.column(1)]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row[i]] for row in found], kind_start_end)
                       for i in (0, 1)]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "base", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id bigint, base {spans}, spans {spans}")


def redact_text(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in capitals; overlapping spans become one, named for the first."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact(documents: DataFrame, model: SpanModel) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced by ``[EMAIL]`` and the like."""
    shared = documents.sparkSession.sparkContext.broadcast((model.trees, model.thresholds))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SpanModel(*shared.value)
        for batch in slices(batches):
            at = batch.schema.get_field_index("text")
            texts = [t and redact_text(t, find_spans(t, own)[1]) for t in (x.as_py() for x in batch.column(at))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(run, documents.schema)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Count certain finds per kind, and list all spans, for every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    found = find_personal_data(documents, train(documents.where("text IS NOT NULL")))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
