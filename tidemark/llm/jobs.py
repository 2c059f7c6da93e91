"""The operators applied to the tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.io import read_table
from tidemark.llm.exact_duplicates import exact_duplicates
from tidemark.llm.html_extraction import extract_pages
from tidemark.llm.license_scan import scan_licenses
from tidemark.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from tidemark.llm.quality_ranking import rank_quality
from tidemark.llm.quality_rules import apply_quality_rules
from tidemark.llm.sequence_packing import pack_sequences
from tidemark.llm.source_mixing import mix_sources
from tidemark.llm.token_files import count_tokens, tokenize_documents
from tidemark.llm.token_alignment import alignment_report
from tidemark.llm.toxicity import score_toxicity
from tidemark.llm.web_archives import archive_pages


def word_tokenizer() -> str:
    """The tokenizer of token files and packing, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), NearDuplicateSettings(shingle_words=4))


def split_by_age(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The older half of the doc_id range (and rows without one), and the newer half."""
    ends = docs.agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).first()
    middle = ((ends.low or 0) + (ends.high or 0)) // 2
    newer = F.coalesce(F.col("doc_id") > middle, F.lit(False))
    return docs.filter(~newer), docs.filter(newer)


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Equal texts: the newer half of the documents arrives as a batch on the stored older half."""
    return exact_duplicates(*split_by_age(read_table(spark, folder, "documents")))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all sources, weighted 3, 1, 2 in turn, of 1.5 times all words."""
    return mix_sources(read_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents laid out in sequences of up to 4,096 tokens."""
    return pack_sequences(count_tokens(read_table(spark, folder, "documents"), word_tokenizer()))


def check_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents, with cutoffs from all labels."""
    return apply_quality_rules(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of all documents, learned from preference pairs."""
    return rank_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def score_documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of all documents."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def scan_document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in all documents."""
    return scan_licenses(read_table(spark, folder, "documents"))


def tokenize_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents."""
    return tokenize_documents(read_table(spark, folder, "documents"), word_tokenizer())


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all pages."""
    return extract_pages(read_table(spark, folder, "pages"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of all documents between a byte-level and a sentencepiece tokenizer of TOKENIZER_DIR."""
    models = os.environ["TOKENIZER_DIR"]
    return alignment_report(read_table(spark, folder, "documents"), os.path.join(models, "byte_bpe_50k.json"),
                            os.path.join(models, "piece_bpe_32k.model"))


def archive_all_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written to web archives and read back."""
    records, _ = archive_pages(read_table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
