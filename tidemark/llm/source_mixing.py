"""Mixing sources to target weights with equal-sized blocks of words.

Sources get integer numbers of blocks by the highest quotients of
Sainte-Lague's method, and each source's blocks are divided among its shards in
the same way.  Within a shard the documents stand in a seeded random order,
cut into blocks; the shard's quota takes the first blocks, going round again
where the quota exceeds the shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.io import work_path, write_table

WORD = r"[^\x20\x09-\x0D]+"


def fill_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Divide ``total`` by weight; what exceeds ``most`` times a size is shared out again."""
    targets = [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size > 0]
    while free:
        share = total / sum(weights[i] for i in free)
        full = [i for i in free if share * weights[i] > most * sizes[i]]
        if not full:
            for i in free:
                targets[i] = share * weights[i]
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            total -= targets[i]
        free = [i for i in free if i not in set(full)]
    return targets


def highest_quotients(claims: Sequence[float], seats: int) -> list[int]:
    """Divide ``seats`` in proportion to ``claims`` by the highest quotients claim / (2 n + 1).

    With k claims the method always grants a claim its share of (seats - k / 2)
    less one half, so only about two seats per claim are dealt one by one.
    Ties go to the earlier claim.
    """
    total = sum(claims)
    if total <= 0 or seats <= 0:
        return [0] * len(claims)
    sure = max(0.0, seats - len(claims) / 2) / total
    won = [max(0, int(claim * sure - 0.5)) for claim in claims]
    heap = [(-claim / (2 * n + 1), i) for i, (claim, n) in enumerate(zip(claims, won)) if claim > 0]
    heapq.heapify(heap)
    for _ in range(seats - sum(won)):
        _, i = heap[0]
        won[i] += 1
        heapq.heapreplace(heap, (-claims[i] / (2 * won[i] + 1), i))
    return won


def _quotas(sizes: DataFrame, per_source: list, targets: list[float], block: int) -> list[tuple]:
    """(source number, shard, shard size, quota in words) for every shard."""
    seats = highest_quotients(targets, round(sum(targets) / block))
    shards: dict[int, list] = {}
    for row in sizes.groupBy("source_no", "shard").agg(F.sum("size").alias("size")).collect():
        shards.setdefault(row.source_no, []).append((row.shard, row.size))
    rows = []
    for number in range(len(per_source)):
        own = sorted(shards.get(number, []))
        blocks = highest_quotients([size for _, size in own], seats[number])
        rows += [(number, shard, size, n * block) for (shard, size), n in zip(own, blocks)]
    return rows


def word_count() -> Column:
    """Words of ``text`` as ``size``; 0 for null and blank texts."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """``mix_sizes`` of documents with ``doc_id``, ``text`` and ``source``; other columns are ignored."""
    return mix_sizes(write_table(docs.select("doc_id", "source", word_count()),
                                 work_path(docs.sparkSession, "source_mixing")), **settings)


def mix_sizes(counted: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
              most: int = 2, block: int = 64, shard_docs: int = 2_000, shards: int = 4_096,
              seed: int = 17) -> DataFrame:
    """Choose how many words of each document go into a mix of all sources.

    ``counted`` is a stored table of ``doc_id``, ``source`` and ``size`` (words).
    Sources in code-point order (null last) take ``weights`` in turn
    and divide ``share`` times all words, each at most ``most`` times its size.
    Sources are cut into shards of about ``shard_docs`` documents, ``shards`` in
    all plus one per source, so the quotas on the driver stay bounded by the
    number of sources.  Blocks have ``block`` words, or fewer where the smallest
    target would otherwise hold less than eight blocks.

    Returns per row ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target``, ``taken`` (words, repeats
    counted).  At a quota's end a document may be taken in part.  The same rows
    and seed give the same mix.
    """
    spark = counted.sparkSession
    found = counted.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    per_source = sorted(found, key=lambda r: (r.source is None, r.source or ""))
    if not per_source:
        return counted.select("*", *(F.lit(0).cast(t).alias(c) for c, t in
                                     (("source_size", "long"), ("target", "double"), ("taken", "long"))))
    rows = sum(r.n for r in per_source)
    targets = fill_targets([r.size for r in per_source],
                           [weights[i % len(weights)] for i in range(len(per_source))],
                           share * sum(r.size for r in per_source), most)
    block = max(1, min([block, *(int(target) // 8 for target in targets if target > 0)]))
    plan = spark.createDataFrame(
        [(i, r.source, r.size, targets[i], 1 + min(r.n // shard_docs, shards * r.n // rows))
         for i, r in enumerate(per_source)],
        "source_no int, source string, source_size long, target double, n_shards long")
    order = F.xxhash64("doc_id", F.lit(seed))
    dealt = (counted.join(F.broadcast(plan), counted.source.eqNullSafe(plan.source)).drop(plan.source)
             .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed + 1)), "n_shards")))
    quotas = spark.createDataFrame(_quotas(dealt, per_source, targets, block),
                                   "source_no int, shard long, shard_size long, quota long")

    before = F.sum("size").over(Window.partitionBy("source_no", "shard").orderBy(order, "doc_id", "size")
                                .rowsBetween(Window.unboundedPreceding, -1))
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(0)
    rest = F.col("quota") - F.col("rounds") * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least("size", rest - F.coalesce("before", F.lit(0))))
    taken = F.least(F.col("rounds") * F.col("size") + part, F.col("size") * most)
    return (dealt.withColumn("before", before).join(F.broadcast(quotas), ["source_no", "shard"])
            .withColumn("rounds", rounds)
            .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken")))


def repeat_documents(rows: DataFrame, mix: DataFrame) -> DataFrame:
    """Documents as often as ``mix`` takes them, rounded to whole documents.

    ``rows`` holds each document as a struct ``row`` under the unique ``key``
    that ``mix`` knows as its doc_id; the result has the struct's columns.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    wanted = mix.select(F.col("doc_id").alias("key"), copies.alias("copies")).filter("copies > 0")
    return (rows.join(wanted, "key").select("row", F.explode(F.sequence(F.lit(1), "copies")))
            .select("row.*"))
