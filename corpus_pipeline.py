"""Training-corpus pipeline: toxic documents out, copies out, sources mixed, sequences packed.

``STAGES`` lists (name, function); each function takes (spark, docs, folder)
and returns a DataFrame, which is written as Parquet and read again as the next
stage's ``docs``.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.io import read_table, work_path, write_table
from tidemark.llm.exact_duplicates import exact_duplicates
from tidemark.llm.jobs import split_by_age, word_tokenizer
from tidemark.llm.near_duplicates import near_duplicates
from tidemark.llm.sequence_packing import pack_sequences
from tidemark.llm.source_mixing import mix_sizes, repeat_documents, word_count
from tidemark.llm.token_files import count_tokens
from tidemark.llm.toxicity import TOXIC_FROM, learn_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    model = learn_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.filter(toxicity_score(model) < TOXIC_FROM)


def _stored_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each document as a struct ``row`` under a stored unique ``key``: a doc_id may repeat or be missing.

    Keys rise with doc_id.
    """
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return write_table(ordered.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")),
                       work_path(spark, "corpus_pipeline_rows"))


def _one_of_each(spark: SparkSession, docs: DataFrame, verdicts: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows that ``verdicts`` keeps."""
    rows = _stored_rows(spark, docs)
    kept = (verdicts(rows.select(F.col("key").alias("doc_id"), "row.text"))
            .filter("kept").select(F.col("doc_id").alias("key")))
    return rows.join(kept, "key", "left_semi").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each text; the later half of the rows meets the earlier as a batch."""
    return _one_of_each(spark, docs, lambda keyed: exact_duplicates(*split_by_age(keyed)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first row of each near-duplicate group."""
    return _one_of_each(spark, docs, near_duplicates)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the source mix takes them.

    Only word counts are stored, with each row's place in its Parquet file; the
    texts are read from there again.
    """
    if not docs.inputFiles():
        docs = write_table(docs, work_path(spark, "corpus_pipeline_documents"))
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    order = [F.col("doc_id"), F.col("text_hash")]
    ordered = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", word_count(), place.alias("place"))
               .repartitionByRange(*order).sortWithinPartitions(*order))
    sizes = write_table(ordered.select(F.monotonically_increasing_id().alias("key"), "source", "size", "place"),
                        work_path(spark, "corpus_pipeline_sizes"))
    taken = mix_sizes(sizes.select(F.col("key").alias("doc_id"), "source", "size")).select(
        F.col("doc_id").alias("key"), "size", "taken")
    placed = sizes.select("key", "place").join(taken, "key").select(F.col("place").alias("doc_id"), "size", "taken")
    return repeat_documents(docs.select(place.alias("key"), F.struct("*").alias("row")), placed)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sequence layout of all documents, a row per piece."""
    return pack_sequences(count_tokens(docs, word_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    base = work_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), f"{base}/{number}")
    return docs
