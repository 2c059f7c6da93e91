"""Near-duplicate detection with one-permutation MinHash.

A document's set holds its distinct word shingles.  One hash per shingle fills
all signature bins at once (one-permutation hashing); an empty bin copies the
bin that a fixed random probe sequence reaches first (optimal densification).
Bands of bins put similar sets into shared buckets.

A bucket is never expanded into all its pairs.  Each bucket links its members
to one centre (a star), the links are confirmed on the full shingle sets, and
only buckets whose members still lie in different groups get another centre,
first the member that shares most with others.  What stars leave open at the
end is settled exactly: members outside a bucket's largest group meet members of
other groups over their rare shingles, one of which any two similar sets share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.io import work_path, write_table
from tidemark.llm.components import connected_components

MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
PROBES = 1024


@dataclass(frozen=True)
class NearDuplicateSettings:
    """Shingle length in words, similarity in percent, and the signature's shape.

    With 32 bands of 4 bins a pair of similarity 0.8 shares no bucket with
    probability 5e-8, a pair of similarity 0.3 shares one with 0.23.
    ``star_rounds`` is the number of centres tried before the exact pass.
    """

    shingle_words: int = 5
    similarity_pct: int = 80
    bands: int = 32
    rows: int = 4
    star_rounds: int = 3


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX[1])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX[2])
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of ``size`` words.

    A-Z count as a-z; words end at ASCII white space.  A text with fewer words
    is one shingle; a text without words (or null) has an empty set.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    digest = xxhash.xxh3_64_intdigest
    hashes = np.fromiter((digest(w) for w in words), np.uint64, len(words))
    width = min(size, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = mix64(total * np.uint64(MIX[0]) + hashes[i:len(words) - width + 1 + i])
    return np.unique(total)


def probe_table(bins: int) -> np.ndarray:
    """For each bin the sequence of bins that it asks when it is empty."""
    cells = np.arange(1, bins * PROBES + 1, dtype=np.uint64) * np.uint64(MIX[0])
    return (mix64(cells) % np.uint64(bins)).astype(np.int64).reshape(bins, PROBES)


def signature(hashes: np.ndarray, bins: int, probes: np.ndarray) -> np.ndarray:
    """The smallest hash in each of ``bins`` (a power of two) equal ranges, densified."""
    shift = np.uint64(64 - (bins.bit_length() - 1))
    starts = np.searchsorted(hashes, np.arange(bins, dtype=np.uint64) << shift)
    ends = np.append(starts[1:], len(hashes))
    filled = ends > starts
    source = np.arange(bins)
    for width in (16, PROBES):
        empty = np.flatnonzero(~filled[source])
        if not len(empty):
            break
        hits = filled[probes[empty, :width]]
        source[empty] = np.where(hits.any(axis=1), probes[empty, hits.argmax(axis=1)], empty)
    source[~filled[source]] = np.argmax(filled)
    return hashes[starts[source]]


def _sketch(settings: NearDuplicateSettings):
    bins = settings.bands * settings.rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = probe_table(bins)
        band_seed = mix64(np.arange(1, settings.bands + 1, dtype=np.uint64))
        for batch in batches:
            sizes, keys, bands = [], [], []
            for text in batch.column("text"):
                hashes = shingle_set(text.as_py(), settings.shingle_words)
                sizes.append(len(hashes))
                if not len(hashes):
                    keys.append(None)
                    bands.append(None)
                    continue
                keys.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                values = band_seed
                for column in signature(hashes, bins, probes).reshape(settings.bands, -1).T:
                    values = mix64(values * np.uint64(MIX[0]) + column)
                bands.append(values.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_key", "bands"])

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                sets = [shingle_set(t.as_py(), size).view(np.int64) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))],
                    names=["node", "shingles"])

    return run


def _confirm(pairs: DataFrame, sets: DataFrame, pct: int) -> DataFrame:
    """Pairs (a, b) whose full sets reach the similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    na, nb = F.size("sa"), F.size("sb")
    shared = F.size(F.array_intersect("sa", "sb"))
    close = F.least(na, nb) * 100 >= F.greatest(na, nb) * pct
    return (pairs.join(left, "a").join(right, "b").filter(close)
            .filter(shared * (100 + pct) >= (na + nb) * pct).select("a", "b"))


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _star_pairs(members: DataFrame, turn: int) -> DataFrame:
    """Each member with its bucket's centre, where the two lie in different groups.

    The centre is the smallest node, then the one that meets most others in
    buckets, then a random one.
    """
    rank = [F.col("node"), -F.col("meetings"), F.xxhash64("node", "band", F.lit(turn))][min(turn, 2)]
    centres = (members.groupBy("band")
               .agg(F.min(F.struct(rank.alias("rank"), "node", "component")).alias("c"),
                    F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low < high")
               .select("band", F.col("c.node").alias("centre"),
                       F.col("c.component").alias("centre_component")))
    return (members.join(centres, "band").filter("component <> centre_component")
            .select(*_ordered("node", "centre")).distinct())


def _open_pairs(members: DataFrame, sets: DataFrame, pct: int, path: str) -> DataFrame:
    """Pairs from buckets that still hold several groups, as far as they may reach the similarity.

    With every set's shingles in order from rare to common, two sets that share
    ``k`` shingles have one in common among all but the last ``k - 1`` of each.
    One side of a pair lies outside its bucket's largest group.
    """
    groups = members.groupBy("band", "component").agg(F.count("*").alias("n"))
    largest = (groups.groupBy("band")
               .agg(F.max(F.struct("n", "component")).alias("m"), F.count("*").alias("k"))
               .filter("k > 1").select("band", F.col("m.component").alias("main")))
    mixed = members.join(largest, "band").groupBy("node").agg(
        F.first("component").alias("component"), F.max(F.col("component") != F.col("main")).alias("outside"))
    shingles = (sets.join(mixed, "node")
                .select("node", "component", "outside", F.size("shingles").alias("n"),
                        F.explode("shingles").alias("shingle")))
    uses = shingles.groupBy("shingle").agg(F.count("*").alias("uses"))
    place = F.row_number().over(Window.partitionBy("node").orderBy("uses", "shingle"))
    rare = write_table(shingles.join(uses, "shingle").withColumn("place", place)
                       .filter(F.col("place") <= F.col("n") - F.ceil(F.col("n") * pct / 100) + 1)
                       .filter("uses > 1").drop("uses"), path)
    other = rare.select("shingle", *(F.col(c).alias(f"other_{c}") for c in rare.columns if c != "shingle"))
    needed = F.ceil((F.col("n") + F.col("other_n")) * pct / (100 + pct))
    once = ~F.col("other_outside") | (F.col("node") < F.col("other_node"))
    return (rare.filter("outside").join(other, "shingle").filter(F.col("component") != F.col("other_component"))
            .filter(once & (F.col("place") <= F.col("n") - needed + 1)
                    & (F.col("other_place") <= F.col("other_n") - needed + 1))
            .select(*_ordered("node", "other_node")).distinct())


def near_duplicates(docs: DataFrame, settings: NearDuplicateSettings | None = None) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    per row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    reachable over links) and ``kept`` (the row is its group's first document).
    Null, empty and blank texts have no set and stay alone; texts with equal
    sets form a group without any comparison.  doc_ids should be unique: of rows
    that share one, any may stand for all.  A row without doc_id joins a group but
    leads none, and its ``kept`` is null.  An empty table gives no rows.
    """
    settings = settings or NearDuplicateSettings()
    spark = docs.sparkSession
    base = work_path(spark, "near_duplicates")
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = write_table(texts.mapInArrow(
        _sketch(settings), "doc_id long, n_shingles long, set_key binary, bands array<long>"),
        f"{base}/sketches")

    nodes = write_table(sketches.filter("set_key is not null").groupBy("set_key")
                        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")),
                        f"{base}/nodes")
    entries = nodes.select("node", F.explode("bands").alias("band"))
    shared = (entries.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1"))
    buckets = write_table(entries.join(shared, "band").groupBy("node")
                          .agg(F.sum("n").alias("meetings"), F.collect_list("band").alias("bands"))
                          .select("node", "meetings", F.explode("bands").alias("band")), f"{base}/buckets")
    wanted = write_table(buckets.select(F.col("node").alias("doc_id")).distinct(), f"{base}/wanted")
    sets = write_table(texts.join(wanted, "doc_id")
                       .mapInArrow(_full_sets(settings.shingle_words), "node long, shingles array<long>")
                       .dropDuplicates(["node"]), f"{base}/sets")

    members = buckets.withColumn("component", F.col("node"))
    links = labels = None
    for turn in range(settings.star_rounds + 1):
        exact = turn == settings.star_rounds
        pairs = (_open_pairs(members, sets, settings.similarity_pct, f"{base}/open") if exact
                 else _star_pairs(members, turn))
        pairs = write_table(pairs, f"{base}/pairs{turn}")
        found = write_table(_confirm(pairs, sets, settings.similarity_pct), f"{base}/links{turn}")
        if found.isEmpty():
            continue
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links, f"{base}/components{turn}")
        if not exact:
            members = write_table(
                buckets.join(labels, "node", "left")
                .withColumn("component", F.coalesce("component", "node")), f"{base}/members{turn}")

    groups = nodes.select("set_key", F.col("node").alias("component_id"))
    if labels is not None:
        groups = (nodes.select("set_key", "node").join(labels, "node", "left")
                  .select("set_key", F.coalesce("component", "node").alias("component_id")))
    grouped = sketches.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"),
                          (F.col("doc_id") == component).alias("kept"))
