"""Exact duplicates of a new batch within itself and against a stored snapshot.

The snapshot's digests go into static binary-fuse filters, one per digest
bucket.  The batch is first grouped by digest on its own; each distinct digest
then asks its bucket's filter.  A negative answer is certain, so those groups
are final; the rest (true copies and about 0.4 % false alarms) meet the
snapshot's groups, where all 32 digest bytes and the text length must agree.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.io import work_path, write_table

FILTER_SCHEMA = "bucket long, seed long, segment long, span long, fingerprints binary"
GROUP = ["text_sha256", "n_bytes"]


class FuseFilter(NamedTuple):
    """Fingerprints of a key set: three cells of neighbouring segments per key."""

    seed: int
    segment: int
    span: int
    fingerprints: np.ndarray


def _scramble(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys + np.uint64(seed)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _cells(hashes: np.ndarray, segment: int, span: int) -> np.ndarray:
    """The three cells of each hash, as a (3, n) table."""
    first = (((hashes >> np.uint64(32)) * np.uint64(span)) >> np.uint64(32)).astype(np.int64)
    mask = segment - 1
    low = hashes.astype(np.int64)
    return np.stack([first, (first + segment) ^ ((low >> 18) & mask), (first + 2 * segment) ^ (low & mask)])


def _fingerprint(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))).astype(np.uint8)


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Filter over 64-bit ``keys``; it answers yes for each of them."""
    keys = np.unique(keys)
    n = len(keys)
    segment = 1 << max(2, int(np.log(max(n, 2)) / np.log(3.33) + 2.25))
    factor = max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(max(n, 3)))
    span = max(1, -(-int(n * factor) // segment) - 2) * segment
    seed = 0
    while True:
        seed += 1
        hashes = _scramble(keys, seed)
        cells = _cells(hashes, segment, span)
        size = span + 2 * segment
        count = np.bincount(cells.ravel(), minlength=size)
        held = np.zeros(size, np.int64)
        for row in cells:
            np.bitwise_xor.at(held, row, np.arange(n))
        layers = []
        alone = np.flatnonzero(count == 1)
        while len(alone):
            key, at = np.unique(held[alone], return_index=True)
            layers.append((key, alone[at]))
            touched = cells[:, key]
            np.subtract.at(count, touched, 1)
            np.bitwise_xor.at(held, touched, np.broadcast_to(key, touched.shape))
            touched = np.unique(touched)
            alone = touched[count[touched] == 1]
        if sum(len(key) for key, _ in layers) == n:
            break
        if seed % 8 == 0:
            span += segment
    prints = np.zeros(size, np.uint8)
    for key, cell in reversed(layers):
        a, b, c = prints[cells[:, key]]
        prints[cell] = _fingerprint(hashes[key]) ^ a ^ b ^ c
    return FuseFilter(seed, segment, span, prints)


def ask_filter(fuse: FuseFilter, keys: np.ndarray) -> np.ndarray:
    """True for every key in the filter, and for about 1 in 256 others."""
    hashes = _scramble(keys, fuse.seed)
    a, b, c = fuse.fingerprints[_cells(hashes, fuse.segment, fuse.span)]
    return (a ^ b ^ c) == _fingerprint(hashes)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    fuse = build_filter(rows["key"].to_numpy().view(np.uint64))
    return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "seed": [fuse.seed], "segment": [fuse.segment],
                         "span": [fuse.span], "fingerprints": [fuse.fingerprints.tobytes()]})


def _screen(rows: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    known = np.zeros(len(rows), bool)
    if len(rows) and len(filters):
        f = filters.iloc[0]
        fuse = FuseFilter(int(f.seed), int(f.segment), int(f.span), np.frombuffer(f.fingerprints, np.uint8))
        known = ask_filter(fuse, rows["key"].to_numpy().view(np.uint64))
    return rows.assign(maybe_known=known)


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, SHA-256 and byte length of every text; null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.length(text).alias("n_bytes"))


def _groups(digests: DataFrame) -> DataFrame:
    return (digests.groupBy(*GROUP).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .withColumn("key", F.xxhash64("text_sha256")))


def exact_duplicates(snapshot: DataFrame, batch: DataFrame, bucket_digests: int = 16_384) -> DataFrame:
    """Group equal texts of a stored ``snapshot`` and a new ``batch``.

    Both need ``doc_id`` and ``text``; other columns are ignored, and either may
    be empty.  Returns one row per input row: ``doc_id``, ``keep_id`` (the
    largest doc_id with that text), ``group_size``, ``kept`` and
    ``text_sha256``.  Null and empty texts are equal.  A row that repeats with
    its doc_id counts in ``group_size`` and shares the verdict.
    """
    spark = snapshot.sparkSession
    base = work_path(spark, "exact_duplicates")
    old = write_table(text_digests(snapshot), f"{base}/snapshot")
    new = write_table(text_digests(batch), f"{base}/batch")
    old_groups = write_table(_groups(old), f"{base}/snapshot_groups")
    new_groups = write_table(_groups(new), f"{base}/batch_groups")
    buckets = 1 + max(old_groups.count(), new_groups.count()) // bucket_digests
    bucket = F.pmod("key", F.lit(buckets)).alias("bucket")

    filters = write_table(old_groups.select("key", bucket).groupBy("bucket")
                          .applyInPandas(_build, FILTER_SCHEMA), f"{base}/filters")
    incoming = new_groups.select("*", bucket)
    screened = write_table(
        incoming.groupBy("bucket").cogroup(filters.groupBy("bucket"))
        .applyInPandas(_screen, incoming.schema.simpleString()[7:-1].replace(":", " ") + ", maybe_known boolean"),
        f"{base}/screened")

    columns = [*GROUP, "keep_id", "group_size"]
    met = (old_groups.select(columns).unionByName(screened.filter("maybe_known").select(columns))
           .groupBy(*GROUP).agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    groups = met.unionByName(screened.filter("not maybe_known").select(columns))
    return (old.unionByName(new).join(groups, GROUP)
            .select("doc_id", "keep_id", "group_size",
                    F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
                    "text_sha256"))
