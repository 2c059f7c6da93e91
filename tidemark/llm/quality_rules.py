"""Document quality rules whose cutoffs keep false rejections under a proven limit.

A document is described by counts over its whole text.  Each rule turns them
into a share between 0 and 1 that is high for poor text.  Labelled good
documents bound how far a cutoff may go: for every stratum and rule, the
smallest cutoff is found at which an exact binomial bound still shows that at
most the allowed share of good documents is rejected.  The error probability
is divided among all strata and rules (Bonferroni).  Among the cutoffs from
there upwards, the one that separates good and poor labels best is used; a
stratum without enough labels rejects nothing.

Everything runs as DataFrame expressions; only rule histograms of a fixed
number of cells reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.io import work_path, write_table

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Upper word counts of the strata; longer documents form the last one.
STRATA = (50, 200, 1_000)
CELLS = 1_000


@dataclass(frozen=True)
class RiskSettings:
    """Allowed false rejections per stratum (all rules together) and the error probability."""

    max_false_rejection: float = 0.02
    error_probability: float = 0.05


def _repeated_words(words: Column, window: int = 5) -> Column:
    """Words that lie in a window found at least twice.

    ``words`` is bound once as a lambda variable, so that the array is not
    built again for every window.
    """
    def hashes(w: Column) -> Column:
        return F.transform(w, lambda x: F.xxhash64(x))

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(h) - (window - 1)),
                           lambda i: F.xxhash64(*(F.get(h, i + (k - 1)) for k in range(window))))

    def repeated(marked: Column) -> Column:
        return F.filter(
            F.transform(marked, lambda x, i: F.when(
                (F.get(marked, i - 1)["h"] == x["h"]) | (F.get(marked, i + 1)["h"] == x["h"]), x["i"])),
            lambda x: x.isNotNull())

    def union(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda x, i: F.least(
                F.lit(window), F.coalesce(F.get(starts, i + 1) - x, F.lit(window)))),
            F.lit(0), lambda total, x: total + x)

    def covered(w: Column) -> Column:
        marked = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return _let(marked, lambda m: _let(F.sort_array(repeated(m)), union))

    def count(w: Column) -> Column:
        return F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))

    return F.when(F.size(words) < window, 0).otherwise(
        _let(words, lambda w: _let(hashes(w), lambda h: _let(windows(h), count))))


def _let(value: Column, use) -> Column:
    """``use`` applied to ``value``, which is computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def text_counts(docs: DataFrame) -> DataFrame:
    """Counts over every text: words, their characters, symbols, repeated lines and words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD))
    return (docs.select("doc_id", text.alias("text"))
            .select("doc_id",
                    F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
                    (F.length("text") - F.length(F.regexp_replace("text", SYMBOL, ""))).alias("n_symbols"),
                    F.length(F.regexp_replace("text", SPACE, "")).alias("word_chars"),
                    F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")).alias("n_upper"),
                    _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"),
                    *(F.col(c).cast("long").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines", "n_upper")),
                    _repeated_words(F.col("words")).cast("long").alias("n_repeat_words")))


def rules() -> dict[str, Column]:
    """Shares between 0 and 1 that are high for poor text."""
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    return {"symbols": F.col("n_symbols") / chars,
            "upper_case": F.col("n_upper") / chars,
            "repeated_words": F.col("n_repeat_words") / F.greatest(F.col("n_words"), F.lit(1)),
            "repeated_lines": F.least(F.lit(1.0), F.col("n_dup_lines") / F.greatest(F.col("n_words"), F.lit(1)))}


def _stratum() -> Column:
    return F.lit(0) + sum((F.col("n_words") >= top).cast("int") for top in STRATA)


def _cell(share: Column) -> Column:
    return F.floor(share * CELLS).cast("int")


def most_rejections(n: int, rate: float, error: float) -> int:
    """Largest k with P(Binomial(n, rate) <= k) <= error, or -1.

    With at most k rejections among n good documents, the true rate of
    rejection is below ``rate`` at confidence 1 - ``error``.
    """
    total, k = 0.0, -1
    while k < n:
        j = k + 1
        total += math.exp(math.lgamma(n + 1) - math.lgamma(j + 1) - math.lgamma(n - j + 1)
                          + j * math.log(rate) + (n - j) * math.log1p(-rate))
        if total > error:
            break
        k = j
    return k


def choose_cutoff(good: dict[int, int], poor: dict[int, int], rate: float, error: float) -> int:
    """Smallest rejected cell of a rule, from histograms of good and poor documents.

    Returns ``CELLS + 1``, which rejects nothing, when no cutoff is safe and useful.
    """
    n_good, n_poor = sum(good.values()), sum(poor.values())
    allowed = most_rejections(n_good, rate, error)
    best, best_gain = CELLS + 1, 0.0
    lost = caught = 0
    for cell in range(CELLS, -1, -1):
        lost += good.get(cell, 0)
        caught += poor.get(cell, 0)
        if lost > allowed:
            break
        gain = caught / max(n_poor, 1) - lost / max(n_good, 1)
        if gain > best_gain:
            best, best_gain = cell, gain
    return best


def learn_cutoffs(counts: DataFrame, labels: DataFrame, risk: RiskSettings) -> dict[tuple[int, str], int]:
    """Cutoff cell per stratum and rule, from every labelled document."""
    named = rules()
    marks = labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    cells = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), _cell(share).alias("cell"))
                                for name, share in named.items())))
    rows = (counts.join(marks, "doc_id").select(_stratum().alias("stratum"), "quality", cells.alias("c"))
            .groupBy("stratum", "c.rule", "c.cell", "quality").count().collect())
    seen: dict[tuple[int, str, int], dict[int, int]] = {}
    for row in rows:
        seen.setdefault((row["stratum"], row["rule"], int(row["quality"] == 1)), {})[row["cell"]] = row["count"]
    tests = (len(STRATA) + 1) * len(named)
    return {(stratum, name): choose_cutoff(seen.get((stratum, name, 1), {}), seen.get((stratum, name, 0), {}),
                                           risk.max_false_rejection / len(named), risk.error_probability / tests)
            for stratum in range(len(STRATA) + 1) for name in named}


def apply_quality_rules(docs: DataFrame, labels: DataFrame, risk: RiskSettings | None = None) -> DataFrame:
    """Judge every document.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``quality``
    (1 good, 0 poor; null is ignored, and of contradicting labels the lower
    counts).  Null and blank texts have no words and fail the base rule, as
    every text of under 10 words and every text with more than a fifth of its
    words in repeated five-word windows.

    Returns per row ``doc_id``, the counts, ``base_failed``, ``kept`` and
    ``failed_rules`` (names of the learned rules that reject it).
    """
    spark = docs.sparkSession
    counts = write_table(text_counts(docs), f"{work_path(spark, 'quality_rules')}/counts")
    cutoffs = learn_cutoffs(counts, labels, risk or RiskSettings())
    stratum = _stratum()
    failed = F.array_compact(F.array(*(
        F.when(_cell(share) >= sum(F.when(stratum == s, cutoffs[s, name]).otherwise(0)
                                   for s in range(len(STRATA) + 1)), F.lit(name))
        for name, share in rules().items())))
    base = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    return (counts.withColumn("base_failed", base).withColumn("failed_rules", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept"), "failed_rules"))
