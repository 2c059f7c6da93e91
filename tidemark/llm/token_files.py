"""Token ids of documents in ORC files.

ORC keeps the ids run-length encoded in stripes that tasks read in parallel;
its row indexes and Bloom filters on doc_id let a lookup skip stripes.  Rows
stand in ascending doc_id order across the files.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.io import ARROW_ROWS, session_setting, work_path
from tidemark.llm.slices import slices

END_ID = 1
MEMORY = 600_000
ROWS = 500
MARKS = string.punctuation.encode()


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    The tokenizer drops white space and never joins across it, so a text's ids
    are those of its words.  It also splits letters from the marks after them.  Unknown
    words of letters are encoded together, and the tokens that end a word tell them apart.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}
        self.parts: dict[bytes, bytes] = {b"": b""}

    def _encode(self, words: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([word.decode() for word in words], add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn_letters(self, words: list[bytes]) -> None:
        """Encode words of letters in one go; halve them where the tokenizer splits one, which then stays unknown."""
        ids = np.frombuffer(self._encode([b" ".join(words)])[0], "<u4")
        stops = (np.flatnonzero(self.ends[ids]) + 1).tolist()
        if len(stops) == len(words):
            self.parts.update(zip(words, (ids[first:stop].tobytes() for first, stop in pairwise([0, *stops])),
                                  strict=True))
        elif len(words) > 1:
            self._learn_letters(words[:len(words) // 2])
            self._learn_letters(words[len(words) // 2:])

    def _learn(self, missing: set[bytes]) -> None:
        cores = [word.rstrip(MARKS) for word in missing]
        split = [(word, core.lower(), word[len(core):]) for word, core in zip(missing, cores, strict=True)]
        letters = sorted(filter(_only_letters, {core for _, core, _ in split}.difference(self.parts)))
        if letters:
            self._learn_letters(letters)
        marks = list({marks for _, _, marks in split}.difference(self.parts))
        self.parts.update(zip(marks, self._encode(marks), strict=True))
        rest = []
        for word, core, marks in split:
            if core in self.parts:
                self.words[word] = self.parts[core] + self.parts[marks]
            else:
                rest.append(word)
        self.words.update(zip(rest, self._encode(rest), strict=True))

    def ids(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of every text; words that are new to all of them are learned together."""
        self.words, self.parts = _older_half(self.words), _older_half(self.parts)
        split = [text.split() for text in texts]
        missing = set(chain.from_iterable(split)).difference(self.words)
        if missing:
            self._learn(missing)
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), "<u4") for words in split]


def _only_letters(word: bytes) -> bool:
    """Whether the tokenizer, which composes and lower-cases characters first, sees nothing but letters."""
    return word.isalpha() or ((text := word.decode()).isalpha() and text.lower().isalpha()
                              and is_normalized("NFC", text))


def _older_half(known: dict) -> dict:
    """``known``, or the half that it learned first once it is full: common words come early."""
    return known if len(known) <= MEMORY else dict(islice(known.items(), MEMORY // 2))


@lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    """The encoder of a tokenizer's JSON text, kept with its words for the next tasks of a Python worker."""
    return WordEncoder(Tokenizer.from_str(model))


def _encode_rows(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text", ROWS):
                ids = [np.append(x, np.uint32(END_ID)) for x in encoder.ids(rows.column("text").to_pylist())]
                sizes = np.array([len(x) for x in ids], np.int64)
                ends = np.cumsum(sizes)
                values = pa.array(np.concatenate(ids).astype(np.int32))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), values)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(ids), part, np.int32)),
                     pa.array(start + ends - sizes), pa.array(sizes), lists],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(ends[-1])

    return run


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(np.asarray(ids.values, dtype="<u4").tobytes()) for ids in batch.column("ids")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), batch.column("part_start"), batch.column("n_tokens"),
             pa.array(sums, pa.int64())], names=["doc_id", "part", "part_start", "n_tokens", "ids_crc32"])


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id and n_tokens of every row, as token files hold them: the text's ids and the end id."""
    model = Tokenizer.from_file(tokenizer_file).to_str()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(model)
        for batch in batches:
            for rows in slices(batch, "text", ROWS):
                sizes = [len(ids) + 1 for ids in encoder.ids(rows.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes, pa.int64())],
                                                 names=["doc_id", "n_tokens"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(count, "doc_id long, n_tokens long")


def write_token_files(docs: DataFrame, model: str, path: str) -> None:
    """Encode every whole text of ``docs`` and write the ids to ORC files in ``path``.

    ``docs`` needs ``doc_id`` and ``text``; null counts as empty.  ``model`` is
    the tokenizer's JSON text.  Every document ends with id 1, so an empty one
    has one id.  A row holds doc_id, part (file number in doc_id order),
    part_start (ids before it in its file), n_tokens and ids.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    with session_setting(docs.sparkSession, ARROW_ROWS, str(ROWS)):
        (texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
         .mapInArrow(_encode_rows(model), "doc_id long, part int, part_start long, n_tokens long, ids array<int>")
         .write.option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01")
         .option("orc.row.index.stride", "1000").option("orc.stripe.size", str(64 << 20)).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.orc(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
    rows = files.mapInArrow(_checksums, "doc_id long, part int, part_start long, n_tokens long, ids_crc32 long")
    return (rows.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("file_start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32"))


def tokenize_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write token files for ``docs`` in a fresh shared folder and read them back."""
    path = work_path(docs.sparkSession, "token_files")
    write_token_files(docs, Tokenizer.from_file(tokenizer_file).to_str(), path)
    return read_token_files(docs.sparkSession, path)
