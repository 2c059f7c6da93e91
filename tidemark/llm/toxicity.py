"""Toxicity scores from class-conditional Kneser-Ney models.

Two models, of toxic and of ordinary documents, give each word a probability
letter by letter.  Both count letter sequences of their own class only and back
off to one table of continuation counts from all documents, so an expression
that a class has hardly seen says nothing either way.  A document's score
compares its two log-likelihoods per word in its worst passage, so neither the
length of a text nor what surrounds a toxic passage changes the score.

Executors count and smooth; only the log-likelihood differences of letter runs
that labelled documents repeat are gathered, as 64-bit hashes with a number.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.io import work_path, write_table
from tidemark.llm.labelled import held_out, labelled_sample

WORD = re.compile(r"[^\W\d_]+")
ORDER = 8
#: Taken off counts of one (wholly) and of two or more.
DISCOUNTS = (1.0, 1.5)
SHARED_DISCOUNT = 0.75
#: Words of a passage.
PASSAGE = 3
TOXIC_FROM = 0.7
MEMORY = 500_000
#: Stands for any last letter that a context's frequent runs do not have.
OTHER = "*"
#: Seed of Spark's xxhash64.
SEED = 42


def letter_runs(word: str) -> list[str]:
    """Each letter and the end mark of ``word``, with up to ``ORDER`` - 1 letters before it."""
    marked = f"^{word}$"
    return [marked[max(0, i - ORDER + 1):i + 1] for i in range(1, len(marked))]


def worst_passage(gaps: np.ndarray) -> float:
    """Largest mean of ``PASSAGE`` neighbouring values; -inf without any.

    The end of a text is followed by its beginning, so a text and its
    repetitions have the same passages, and short texts have whole ones too.
    """
    if not len(gaps):
        return -math.inf
    ring = np.resize(gaps, len(gaps) + PASSAGE - 1)
    return float(np.lib.stride_tricks.sliding_window_view(ring, PASSAGE).mean(axis=1).max())


def _hashes(runs: list[str]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(run.encode(), SEED) for run in runs), np.uint64, len(runs)).view(np.int64)


@dataclass
class ToxicityModel:
    """Log-likelihood differences of letter runs by sorted hash; ``OTHER`` ends those of unknown runs."""

    keys: np.ndarray
    gaps: np.ndarray
    cut: float = 3.0
    steepness: float = 2.0

    def _find(self, runs: list[str]) -> np.ndarray:
        """The runs' differences, NaN where unknown."""
        hashes = _hashes(runs)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, self.gaps[at], np.nan)

    def words(self, words: list[str]) -> np.ndarray:
        """log P(word | toxic) - log P(word | ordinary) of each word."""
        runs = [run for word in words for run in letter_runs(word)]
        if not len(self.keys):
            return np.zeros(len(words))
        found = self._find(runs)
        unknown = np.flatnonzero(np.isnan(found))
        found[unknown] = np.nan_to_num(self._find([runs[i][:-1] + OTHER for i in unknown]))
        return np.add.reduceat(found, np.cumsum([0] + [len(word) + 1 for word in words[:-1]]))

    def surplus(self, text: str, known: dict[str, float]) -> float:
        """Log-likelihood difference per word in the worst passage; ``known`` remembers words."""
        words = WORD.findall(text.lower())
        if len(known) >= MEMORY:
            known.clear()
        if new := list(set(words).difference(known)):
            known.update(zip(new, self.words(new).tolist()))
        return worst_passage(np.fromiter(map(known.__getitem__, words), float, len(words)))

    def score(self, surplus: float) -> float:
        """Between 0 and 1; ``TOXIC_FROM`` at the learned cut."""
        odds = math.log(TOXIC_FROM / (1 - TOXIC_FROM)) + self.steepness * (surplus - self.cut)
        return 1 / (1 + math.exp(-max(odds, -700.0)))


def half_of(text: str) -> int:
    """The half of the labelled documents that a text and its copies belong to."""
    return zlib.crc32(text.encode()) & 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word by part: 2 * half + label, or 4 (never counted) without a label."""
    def rows() -> Iterator[pa.RecordBatch]:
        for part, counts in enumerate(found):
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(counts), pa.string()), pa.array([part] * len(counts), pa.int32()),
                     pa.array(list(counts.values()), pa.int64())], names=["word", "part", "n"])
                counts.clear()

    found = [Counter() for _ in range(5)]
    for batch in batches:
        for value, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            text = value.as_py()
            words = set(WORD.findall(text.lower()))
            if toxic is None:
                dict.update(found[4], dict.fromkeys(words, 0))
            else:
                found[2 * half_of(text) + toxic].update(words)
            if sum(map(len, found)) >= MEMORY:
                yield from rows()
    yield from rows()


def count_runs(docs: DataFrame, labels: DataFrame, path: str) -> DataFrame:
    """Letter runs of all documents, with the labelled documents' counts in ``n0`` to ``n3`` by part.

    Held-out documents count as unlabelled, so their texts need not meet the labels.
    """
    marks = (labels.filter(~held_out() & F.col("toxic").isNotNull()).groupBy("doc_id")
             .agg((F.max("toxic") == 1).cast("int").alias("toxic")))
    texts = docs.filter("text is not null").select("doc_id", "text")
    words = (texts.filter(~held_out()).join(marks, "doc_id", "left").select("text", "toxic")
             .unionByName(texts.filter(held_out()).select("text", F.lit(None).cast("int").alias("toxic")))
             .mapInArrow(_count_words, "word string, part int, n long"))
    parts = [f"n{part}" for part in range(4)]
    words = write_table(words.groupBy("word").agg(*(
        F.sum(F.when(F.col("part") == i, F.col("n")).otherwise(0)).alias(name) for i, name in enumerate(parts))),
        f"{path}/words")
    runs = F.expr(f"""transform(sequence(2, length(word) + 2), i -> substring(
        concat('^', word, '$'), greatest(1, i - {ORDER - 1}), least(i, {ORDER})))""")
    return write_table(words.select(F.explode(runs).alias("run"), *parts).groupBy("run")
                       .agg(*(F.sum(name).alias(name) for name in parts)), f"{path}/runs")


def shared_backoff(runs: DataFrame, path: str) -> DataFrame:
    """Kneser-Ney probability of a run's last letter, from how many letters precede each run.

    Returns ``run`` and ``backoff`` for every ending of ``runs`` but themselves.
    """
    tail, context = F.expr("substring(run, 2)"), F.expr("left(run, length(run) - 1)")
    endings = (runs.select(F.explode(F.expr("transform(sequence(1, length(run) - 1), i -> substring(run, i))"))
                           .alias("run")).distinct())
    before = endings.groupBy(tail.alias("run")).agg(F.count("*").alias("n")).withColumn("context", context)
    before = write_table(before, f"{path}/before")
    sums = before.groupBy("context").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
    steps = write_table(before.join(sums, "context").select(
        "run", ((F.col("n") - SHARED_DISCOUNT) / F.col("total")).alias("own"),
        (SHARED_DISCOUNT * F.col("kinds") / F.col("total")).alias("share")), f"{path}/steps")
    letters = steps.filter("length(run) = 1").count() + 1
    shorter = steps.limit(0).select("run", F.lit(0.0).alias("backoff"))
    levels = None
    for length in range(1, ORDER):
        level = steps.filter(F.length("run") == length).withColumn("tail", tail)
        if length == 1:
            level = level.withColumn("backoff", F.lit(1 / letters))
        else:
            level = level.join(shorter.withColumnRenamed("run", "tail"), "tail")
        shorter = write_table(level.select("run", (F.col("own") + F.col("share") * F.col("backoff")).alias("backoff")),
                              f"{path}/level{length}")
        levels = shorter if levels is None else levels.unionByName(shorter)
    return levels


def fit_model(runs: DataFrame, halves: tuple[int, ...]) -> ToxicityModel:
    """Models of both classes from the counts of some halves.

    ``runs`` needs ``run``, ``context``, ``backoff`` and the counts by part.
    """
    counts = [sum((F.col(f"n{2 * half + toxic}") for half in halves), F.lit(0)).alias(f"c{toxic}") for toxic in (0, 1)]
    seen = runs.select("run", "context", "backoff", *counts).filter("c0 + c1 > 0")

    def freed(c: str) -> Column:
        return F.when(F.col(c) > 1, DISCOUNTS[1]).when(F.col(c) == 1, DISCOUNTS[0]).otherwise(0.0)

    def left(toxic: int) -> Column:
        return F.when(F.col(f"total{toxic}") > 0, F.col(f"freed{toxic}") / F.col(f"total{toxic}")).otherwise(1.0)

    def probability(toxic: int) -> Column:
        own = F.col(f"c{toxic}")
        kept = F.when(own > 1, (own - DISCOUNTS[1]) / F.col(f"total{toxic}")).otherwise(0.0)
        return kept + F.col(f"left{toxic}") * F.col("backoff")

    contexts = (seen.groupBy("context")
                .agg(*(F.sum(f"c{t}").alias(f"total{t}") for t in (0, 1)),
                     *(F.sum(freed(f"c{t}")).alias(f"freed{t}") for t in (0, 1)),
                     F.max(F.greatest("c0", "c1")).alias("most"))
                .filter("most > 1").withColumns({f"left{t}": left(t) for t in (0, 1)}))
    known = seen.filter("greatest(c0, c1) > 1").join(contexts, "context")
    gaps = (known.select(F.xxhash64("run").alias("key"), F.log(probability(1) / probability(0)).alias("gap"))
            .unionByName(contexts.select(F.xxhash64(F.concat("context", F.lit(OTHER))).alias("key"),
                                         F.log(F.col("left1") / F.col("left0")).alias("gap"))))
    found = gaps.select("key", F.col("gap").cast("float")).toArrow()
    keys, values = found.column("key").to_numpy(), found.column("gap").to_numpy()
    order = np.argsort(keys)
    return ToxicityModel(keys[order], values[order])


def choose_cut(surplus: np.ndarray, toxic: np.ndarray, default: float) -> float:
    """The cut with the best F1; ``default`` when no toxic document lies above 0."""
    cuts = np.unique(surplus[surplus > 0])
    if not len(cuts) or not (surplus[toxic] > 0).any():
        return default
    positive, ordinary = np.sort(surplus[toxic]), np.sort(surplus[~toxic])
    hits = len(positive) - np.searchsorted(positive, cuts)
    false = len(ordinary) - np.searchsorted(ordinary, cuts)
    best = int(np.argmax(2 * hits / (hits + false + len(positive))))
    return float((cuts[best] + surplus[surplus < cuts[best]].max(initial=0.0)) / 2)


def toxicity_score(model: ToxicityModel | None) -> Column:
    """Score between 0 and 1 of column ``text``; 0 everywhere without a model."""
    if model is None:
        return F.lit(0.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(model.surplus(text, known)) for text in texts], dtype=float)

    known: dict[str, float] = {}
    return score(F.coalesce(F.col("text"), F.lit("")))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4_000) -> ToxicityModel | None:
    """Models from all labelled documents that are not held out; None when either label is missing.

    Only the cut comes from a sample, of ``sample_rows`` documents.  Models that
    have not seen them score them: each half's documents by the other half's.
    """
    path = work_path(docs.sparkSession, "toxicity")
    runs = count_runs(docs, labels, path)
    if not all(runs.agg(F.sum(F.col("n0") + F.col("n2")), F.sum(F.col("n1") + F.col("n3"))).first()):
        return None
    backoff = shared_backoff(runs, path).withColumnRenamed("run", "tail")
    runs = write_table(runs.filter("n0 + n1 + n2 + n3 > 0")
                       .withColumns({"tail": F.expr("substring(run, 2)"),
                                     "context": F.expr("left(run, length(run) - 1)")})
                       .join(backoff, "tail").drop("tail"), f"{path}/smoothed")
    sample = labelled_sample(docs, labels, "toxic", sample_rows)
    halves = np.array([half_of(text) for text, _ in sample], int)
    surplus = np.zeros(len(sample))
    for half in (0, 1):
        part, known = fit_model(runs, (1 - half,)), {}
        for i in np.flatnonzero(halves == half):
            surplus[i] = part.surplus(sample[i][0], known)
    model = fit_model(runs, (0, 1))
    model.cut = choose_cut(surplus, np.array([label == 1 for _, label in sample], bool), model.cut)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4_000) -> DataFrame:
    """Score the whole text of every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``
    (1 toxic, 0 not).  Null and empty texts get the lowest score.  Returns per
    row ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.7 on).
    """
    model = learn_toxicity(docs, labels, sample_rows)
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))
