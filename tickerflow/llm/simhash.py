"""SimHash near-duplicates: fingerprints, bit-sliced comparison, and components.

A fingerprint has 64 bits, each the majority of that bit over the XXH64 hashes of
a text's word shingles.  Documents link when their fingerprints differ in at most
``radius`` bits, and a component is everything reachable over links.

Equal fingerprints are grouped first.  A fingerprint is cut into ``radius + 2``
parts; two that link agree on at least two parts, so only fingerprints that share
two parts are compared.  The comparison is bit-sliced: bit planes hold one
bit of 64 fingerprints per machine word, carry-save counters add up the differing
bits of all lanes at once, and rows are abandoned as soon as all their lanes
exceed the radius.  Buckets above ``crowded`` fingerprints are split into blocks
that meet pairwise in separate tasks, so no bucket has to fit into one of them.

Defined cases: a null text counts as empty; a text without words has fingerprint
zero and links like any other.  Rows without a doc_id get the component of their
fingerprint, if a document with an id shares it, and null otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm.components import connected_components
from tickerflow.llm.storage import stored

SEED = 42
#: Rows that are compared with each other at a time.
BLOCK = 1024


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text: ASCII lower-cased words between ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    shingles = zip(*(words[i:] for i in range(shingle_words)))
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint's 64 bits as a long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id bigint, print bigint")


def near_lanes(prints: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each row with any, the later rows within ``radius`` bits, by bit planes."""
    n = len(prints)
    bits = np.unpackbits(prints.view(np.uint8).reshape(n, 8), axis=1, bitorder="little")
    lanes = np.zeros((64, -(-n // 64) * 64), np.uint8)
    lanes[:, :n] = bits.T
    planes = np.packbits(lanes, axis=1, bitorder="little").view(np.uint64)
    masks = bits.astype(np.uint64) * np.uint64(0xFFFFFFFFFFFFFFFF)
    width = radius.bit_length()
    for first in range(0, n, 64):
        rows, word = np.arange(first, min(first + 64, n)), first // 64
        later = np.arange(word * 64, lanes.shape[1])
        over = np.packbits((later <= rows[:, None]) | (later >= n), axis=1, bitorder="little").view(np.uint64)
        # The counters start so high that the first bit beyond the radius overflows them.
        counters = [np.full_like(over, 0xFFFFFFFFFFFFFFFF if (2**width - 1 - radius) >> k & 1 else 0) for k in range(width)]
        for bit in range(64):
            carry = planes[bit, word:] ^ masks[rows, bit][:, None]
            for k in range(width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over = over | carry
            if bit % 8 == 7:
                alive = ~(over == 0xFFFFFFFFFFFFFFFF).all(axis=1)
                if not alive.all():
                    rows, over, counters = rows[alive], over[alive], [c[alive] for c in counters]
                if not len(rows):
                    break
        for row, lane in zip(rows, over):
            yield int(row), np.flatnonzero(np.unpackbits(~lane.view(np.uint8), bitorder="little")) + word * 64


def block_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected within a block: each row to its part's first row."""
    label = np.arange(len(prints))
    for row, near in near_lanes(prints, radius):
        parts = np.unique(np.append(label[near], label[row]))
        if len(parts) > 1:
            label[np.isin(label, parts)] = parts[0]
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return linked, label[linked]


def _buckets(radius: int) -> list[int]:
    """Masks of 64 bits that each cover two of ``radius + 2`` parts."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    parts = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(parts, 2)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(prints: DataFrame, radius: int = 3, crowded: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect all rows of ``node``, ``print`` within ``radius`` bits."""
    keyed = prints.select("node", "print", F.posexplode(F.array(
        *(F.col("print").bitwiseAND(F.lit(_signed(mask)).cast("long")) for mask in _buckets(radius)))).alias("mask", "part"))
    sizes = (
        keyed.groupBy("mask", "part").agg(F.count("*").alias("members")).where("members > 1")
        .withColumn("blocks", F.ceil(F.col("members") / crowded).cast("int")).drop("members")
    )
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    groups = (
        keyed.join(sizes, ["mask", "part"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("mask", "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "print")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def compared(table: pa.Table) -> pa.RecordBatch:
            node = table["node"].to_numpy()
            high, low = block_links(np.ascontiguousarray(table["print"].to_numpy()).view(np.uint64), radius)
            return pa.record_batch([pa.array(node[high]), pa.array(node[low])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < BLOCK:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            # The last group may go on in the next batch; it waits for the rest.
            keys = np.stack([table[c].to_numpy() for c in ("mask", "part", "i", "j")])
            starts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            done = 0
            for end in starts:
                if end - done >= BLOCK or end == starts[-1]:
                    yield compared(table.slice(done, end - done))
                    done = end
            held = table.slice(done).to_batches()
        if held:
            yield compared(pa.Table.from_batches(held))

    return (
        groups.repartition("mask", "part", "i", "j").sortWithinPartitions("mask", "part", "i", "j")
        .mapInArrow(run, "a bigint, b bigint")
    )


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hexadecimal) and ``component_id`` of every document.

    ``component_id`` is the smallest doc_id reachable over links, the document's
    own included.
    """
    prints = stored(fingerprints(documents, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(nodes.where("node IS NOT NULL"), radius))
    resolved = nodes.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return prints.join(resolved, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
