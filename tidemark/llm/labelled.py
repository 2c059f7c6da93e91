"""Bounded samples of labelled documents, and the rows held out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out() -> Column:
    """True for the third of all doc_ids that no classifier learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> list[tuple[str, int]]:
    """Up to ``rows`` documents with their label, chosen by a hash of doc_id: (text, label).

    Held-out rows and null labels are left out; null texts count as empty.
    """
    key = F.xxhash64("doc_id")
    chosen = (labels.filter(~held_out() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(key, "doc_id").limit(rows))
    found = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").collect())
    return [(row.text, int(row.label)) for row in sorted(found, key=lambda r: (r.doc_id, r.text))]
