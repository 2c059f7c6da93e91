"""Periodic runs: stretches of a text in which the same words return again and again.

Words arrive in order.  Every completed block of 2^k words becomes a catcher: as
words are appended, the suffix of 2^k words is compared with the block, for
periods from 2^(k+1) - 1 to 2^(k+2) - 2.  A suffix that equals the block at
distance ``p`` catches a square of period ``p``, and squares of neighbouring
blocks merge into one run.  Every period belongs to one block length, and every
square covers a whole block of that length in its first half, so none is missed.

Comparisons use hashes that any part of the text has at hand; the words
themselves decide at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.slices import slices

BASE = 0x9E3779B97F4A7C15
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


class Powers:
    """Powers of ``BASE`` and of its inverse modulo 2^64, as far as they were needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = 1 << n.bit_length()
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(size - 1, x, np.uint64)))
                                  for x in (BASE, pow(BASE, -1, 1 << 64)))


class SquareCatchers:
    """The catchers of one text, which may arrive in several parts."""

    def __init__(self, powers: Powers | None = None) -> None:
        self.powers = powers or Powers()
        self.words = np.empty(0, np.uint64)
        self.sums = np.zeros(1, np.uint64)
        self.squares: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def _hash(self, at: np.ndarray, length: int) -> np.ndarray:
        return (self.sums[at + length] - self.sums[at]) * self.powers.down[at]

    def append(self, words: np.ndarray) -> None:
        """Add words (64-bit numbers) and catch the squares that end in them."""
        old, n = len(self.words), len(self.words) + len(words)
        self.powers.reach(n + 1)
        with np.errstate(over="ignore"):
            added = self.sums[-1] + np.cumsum(words * self.powers.up[old:n])
        self.words = np.concatenate([self.words, words]) if old else words
        self.sums = np.append(self.sums, added)
        block = 1
        while 3 * block - 1 <= n:
            self._advance(block, old, n)
            block *= 2

    def _advance(self, block: int, old: int, n: int) -> None:
        """Compare the suffixes that end in the new words with the completed blocks they can match."""
        first = max(0, (old - 5 * block + 2) // block) * block
        hashes = (self.sums[first + block:] - self.sums[first:-block]) * self.powers.down[first:n - block + 1]
        rows = (n - 3 * block + 1 - first) // block + 1
        if rows <= 0:
            return
        blocks = hashes[:rows * block:block, None]
        later = np.zeros((rows + 1) * block, np.uint64)
        suffixes = hashes[2 * block - 1:][:len(later)]
        later[:len(suffixes)] = suffixes
        later = later.reshape(-1, block)
        for shift in (0, 1):
            hits = np.flatnonzero(later[shift:rows + shift] == blocks)
            if len(hits):
                start = first + hits // block * block
                period = (2 + shift) * block - 1 + hits % block
                end = start + period + block
                new = (end > old) & (end <= n)
                self.squares.setdefault(block, []).append((period[new], start[new]))

    def runs(self, exponent: int = 2, least: int = 2) -> list[tuple[int, int, int]]:
        """(start, length, period) of all maximal runs of ``least`` words and ``exponent`` periods, in order.

        ``exponent`` is 2 at least; the period is the smallest of the run.
        """
        found = [run for block, caught in self.squares.items() for run in self._merge(block, caught, exponent, least)]
        smallest: dict[tuple[int, int], int] = {}
        for start, length, period in found:
            smallest[start, length] = min(period, smallest.get((start, length), period))
        return sorted(run for (start, length), period in smallest.items()
                      for run in self._confirm(start, length, period, exponent, least))

    def _merge(self, block: int, caught: list, exponent: int, least: int) -> list[tuple[int, int, int]]:
        """Join squares of equal period from neighbouring blocks and widen them to their full length."""
        period, start = (np.concatenate(x) for x in zip(*caught, strict=True))
        order = np.lexsort((start, period))
        period, start = period[order], start[order]
        breaks = np.flatnonzero((np.diff(period) != 0) | (np.diff(start) != block)) + 1
        left = start[np.append(0, breaks)] if len(start) else start
        right = start[np.append(breaks, len(start)) - 1] + block if len(start) else start
        period = period[np.append(0, breaks)] if len(start) else period
        needed = np.maximum(least, exponent * period)
        wide = right - left + period + 2 * (block - 1) >= needed
        left, right, period, needed = left[wide], right[wide], period[wide], needed[wide]
        n, step = len(self.words), block // 2
        while step and len(left):
            at = np.maximum(left - step, 0)
            left = np.where((left >= step) & (self._hash(at, step) == self._hash(at + period, step)), at, left)
            room = right + period + step <= n
            at = np.where(room, right, 0)
            far = np.where(room, right + period, 0)
            right = np.where(room & (self._hash(at, step) == self._hash(far, step)), right + step, right)
            step //= 2
        length = right + period - left
        return [(int(a), int(b), int(p)) for a, b, p, m in zip(left, length, period, needed, strict=True) if b >= m]

    def _confirm(self, start: int, length: int, period: int, exponent: int, least: int) -> Iterator[tuple]:
        """The parts of a run whose words really return after ``period`` words: all of it, save for hash accidents."""
        words = self.words[start:start + length]
        wrong = np.flatnonzero(words[period:] != words[:-period])
        for low, high in zip(np.append(-1, wrong) + 1, np.append(wrong, length - period), strict=True):
            if high > low and high - low + period >= max(least, exponent * period):
                yield start + int(low), int(high - low) + period, period


def text_runs(words: list[bytes], powers: Powers, exponent: int, least: int) -> list[tuple[int, int, int]]:
    """Runs of a text given as its words."""
    catchers = SquareCatchers(powers)
    catchers.append(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
    return catchers.runs(exponent, least)


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with every run cut down to its first period, words joined by blanks."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(words)


def _find(exponent: int, least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, found, texts = [], [], []
                for text in part.column("text"):
                    words = (text.as_py() or b"").split()
                    runs = text_runs(words, powers, exponent, least)
                    sizes.append(len(words))
                    found.append(runs)
                    texts.append(collapse(words, runs))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(found, RUN_TYPE),
                     pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "runs", "collapsed"])

    return run


def periodic_runs(docs: DataFrame, exponent: int = 4, least: int = 6) -> DataFrame:
    """Find the periodic runs of every whole text and cut them down to one period.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Words end
    at ASCII white space and compare byte by byte.  Returns per row ``doc_id``,
    ``n_words``, ``runs`` (start, length and smallest period in words, by start;
    runs of ``exponent`` periods and ``least`` words at least) and ``collapsed``.
    Null, empty and blank texts have no words, no runs and an empty collapsed
    text.  Repeated rows each get their own result; an empty table gives no rows.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(
        _find(exponent, least),
        "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(found: DataFrame) -> DataFrame:
    """One flat row per document of ``periodic_runs``: its strongest run and digests of all runs and the text.

    The strongest run repeats its period most often; ties go to the smallest
    start, then to the smallest period.  Without runs its columns are null.
    """
    stronger = """array_sort(runs, (a, b) -> case
        when a.length * b.period <> b.length * a.period
        then if(a.length * b.period > b.length * a.period, -1, 1)
        when a.start <> b.start then if(a.start < b.start, -1, 1)
        else if(a.period < b.period, -1, if(a.period > b.period, 1, 0)) end)"""
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    best = F.try_element_at(F.expr(stronger), F.lit(1))
    return (found.withColumn("best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
                    F.sha2(F.expr(lines), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
