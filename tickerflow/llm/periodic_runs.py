"""Periodic runs: stretches of a text in which the same words come round again and again.

A run has period q if words q apart are identical; it is as long as possible and q is as
small as possible.  Runs are found from the common beginnings of a text's suffixes:

1. Suffixes are put in order by doubling: once the classes of equal 2**k words are known,
   those of 2**(k + 1) words follow.  Suffixes that are already unique drop out, which in
   ordinary prose are nearly all after four words.
2. Neighbours in that order are united from the longest common prefix down, the smaller
   class into the larger.  A class is a set of positions that share so many words.
3. Two positions that become neighbours in a united class, at a distance within the length
   they share, seed a run: the distance is its period, and the shared words give its end.

The order in which positions become neighbours is read off backwards: the larger class is
kept as a linked list, and taking the moved positions out again shows whom each of them met.

Texts are worked off in blocks of about ``BLOCK`` words inside a task; a longer text is a
block of its own.  Defined cases: null texts have no words and no runs, and come back null;
rows that repeat, or have no doc_id, are treated like any other.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that are put in order together.
BLOCK = 200_000

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def refine(rank: np.ndarray, open_: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split classes of equal rank by what follows their members.

    A rank is the place of a class in the order of all suffixes.  ``open_`` lists the members
    of classes with several members; returns new ranks and those that are still open.
    """
    key = rank[open_] * (following.max(initial=0) + 2) + following + 1
    order = np.argsort(key, kind="stable")
    key, members = key[order], open_[order]
    index = np.arange(len(members))

    def first(values: np.ndarray) -> np.ndarray:
        """Where the stretch of equal values begins that each one lies in."""
        return np.maximum.accumulate(np.where(np.diff(values, prepend=values[:1] - 1) != 0, index, 0))

    start = first(key)
    out = rank.copy()
    out[members] = rank[members] + start - first(rank[members])
    return out, members[np.bincount(start, minlength=len(members))[start] > 1]


def suffix_classes(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks by the first 2**k words from each position, for k = 0, 1, ... until all differ."""
    rank, open_ = refine(np.zeros(len(codes), np.int64), np.arange(len(codes)), codes)
    levels = [rank]
    while len(open_):
        after = open_ + (1 << (len(levels) - 1))
        following = np.where(after < len(codes), rank[np.minimum(after, len(codes) - 1)], -1)
        rank, open_ = refine(rank, open_, following)
        levels.append(rank)
    return levels


def shared_prefixes(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the order of suffixes and how many words they share, from the most down to ``least``."""
    levels = suffix_classes(codes)
    coarse = levels[min(least.bit_length() - 1, len(levels) - 1)]
    order = np.flatnonzero(np.bincount(coarse, minlength=len(coarse))[coarse] > 1)
    order = order[np.argsort(levels[-1][order])]
    a, b = order[:-1], order[1:]
    shared = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        at, there = a + shared, b + shared
        inside = np.maximum(at, there) < len(codes)
        same = inside & (levels[k][np.where(inside, at, 0)] == levels[k][np.where(inside, there, 0)])
        shared += same.astype(np.int64) << k
    falling = np.argsort(-shared, kind="stable")
    falling = falling[shared[falling] >= least]
    return a[falling], b[falling], shared[falling]


def newly_adjacent(a: list[int], b: list[int], shared: list[int]) -> Iterator[tuple[int, int, int]]:
    """Positions that become neighbours as classes unite, and how many words they share."""
    parent, members, moves = {}, {}, []

    def root(x: int) -> int:
        while (above := parent.setdefault(x, x)) != x:
            parent[x] = parent.setdefault(above, above)
            x = parent[x]
        return x

    for x, y, words in zip(a, b, shared):
        x, y = root(x), root(y)
        large, small = members.setdefault(x, [x]), members.setdefault(y, [y])
        if len(large) < len(small):
            x, y, large, small = y, x, small, large
        parent[y] = x
        large += small
        moves.append((words, small))

    # None stands before the first and after the last position of a class.
    before, after = {}, {}

    def link(ordered: list[int]) -> None:
        before.update(zip(ordered, [None, *ordered]))
        after.update(zip(ordered, [*ordered[1:], None]))

    for x in [x for x in members if parent[x] == x]:
        link(sorted(members[x]))
    for words, moved in reversed(moves):
        moved.sort()
        for x, own_before, own_after in zip(moved, [None, *moved], [*moved[1:], None]):
            if before[x] not in (None, own_before):
                yield before[x], x, words
            if after[x] not in (None, own_after):
                yield x, after[x], words
        for x in moved:
            after[before[x]], before[after[x]] = after[x], before[x]
        link(moved)


def find_runs(codes: np.ndarray, least_words: int = 6, least_periods: int = 4) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and then period.

    A run has at least ``least_words`` words and ``least_periods`` (2 or more) periods.
    """
    most = least_periods - 1
    least = min(max(least_words - q, most * q) for q in range(1, least_words + 1))
    starts: dict[tuple[int, int], int] = {}
    for i, j, words in newly_adjacent(*(x.tolist() for x in shared_prefixes(codes, least))):
        period = j - i
        if period * most <= words and period + words >= least_words:
            run = period, j + words
            starts[run] = min(i, starts.get(run, i))
    return np.array(sorted((i, end - i, period) for (period, end), i in starts.items()), np.int64).reshape(-1, 3)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words of a text less those that a run repeats; its first period stays."""
    if not len(runs):
        return words
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def _blocks(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    """The words of neighbouring texts, about ``BLOCK`` at a time."""
    block, size = [], 0
    for text in texts:
        words = (text or b"").split()
        if block and size + len(words) > BLOCK:
            yield block
            block, size = [], 0
        block.append(words)
        size += len(words)
    if block:
        yield block


def _block_runs(block: list[list[bytes]], least_words: int, least_periods: int) -> list[np.ndarray]:
    """Runs of each text; equal words of different texts get different codes, so that texts don't mix."""
    ids: dict[bytes, int] = defaultdict(count().__next__)
    lengths = np.array([len(words) for words in block])
    codes = np.fromiter((ids[w] for words in block for w in words), np.int64, int(lengths.sum()))
    codes += np.repeat(np.arange(len(block)), lengths) * len(ids)
    found = find_runs(codes, least_words, least_periods)
    ends = np.cumsum(lengths)
    parts = np.split(found, np.searchsorted(found[:, 0], ends[:-1]))
    return [part - [[start, 0, 0]] for part, start in zip(parts, (ends - lengths).tolist())]


def periodic_runs(documents: DataFrame, least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """``doc_id``, ``runs`` (start, length and period in words) and ``collapsed`` of every whole text.

    ``collapsed`` is the text with single spaces between words and each run cut to one period.
    """
    run_list = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, at = batch.column(1).to_pylist(), 0
            for block in _blocks(texts):
                runs = _block_runs(block, least_words, least_periods)
                collapsed = [None if text is None else b" ".join(without_repeats(words, own))
                             for text, words, own in zip(texts[at:at + len(block)], block, runs)]
                rows = np.concatenate(runs)
                offsets = pa.array(np.cumsum([0, *map(len, runs)]), pa.int32())
                structs = pa.StructArray.from_arrays([pa.array(rows[:, i].copy()) for i in range(3)], fields=list(run_list.value_type))
                yield pa.record_batch([batch.column(0).slice(at, len(block)), pa.ListArray.from_arrays(offsets, structs, type=run_list),
                                       pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])
                at += len(block)

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.mapInArrow(run, f"doc_id bigint, runs {RUNS}, collapsed string")


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of runs, the longest run, and digests of all runs and of the collapsed text, for every document."""
    # Of equally long runs the first counts, then the one with the smaller period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return periodic_runs(documents).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("(1000 * longest.length) div -longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"))
