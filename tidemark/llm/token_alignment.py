"""Alignment of two tokenizers: which tokens of one cover the same bytes as which tokens of the other.

Both encode the same bytes: a blank and the text.  Byte positions at which both
end a token cut the text into groups, and all tokens of a group are linked.

Where a token ends follows from the decoded bytes of the tokens before it.  The
spans that the libraries report would say nothing about tokens inside a character.

No token of either side reaches over a single blank between two words, so words
are aligned once and remembered; when there are too many, those used most stay.
Links are counted over all documents: documents are handled in chunks, each with
a dictionary of its own id pairs, and only dictionaries meet in a shuffle by pair.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tidemark.io import ARROW_ROWS, session_setting, work_path, write_table
from tidemark.llm.slices import slices

BLANK = "▁"
WORD_START = re.compile(r"(?<=[^ ]) (?=\S)")
MEMORY = 150_000
PAIR_MEMORY = 4_000_000
BATCH = 5_000
LINE = 50
CHUNK = 400
PAIR = 1 << 32
MARKS = ",|;"  # after an id, after the last one of a, after the last one of a group
ALIGNED = ("chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "links array<int>, times array<long>, pairs array<long>, holders array<long>")
SCORED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """Bytes of every id of a byte-level tokenizer.

    Its vocabulary writes printable Latin-1 characters as themselves and the
    other bytes, in order, as the characters from 256 on.
    """
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        tokens[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
    return tokens


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """Bytes of every id of a sentencepiece model with byte fallback."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(BLANK, " ").encode()
            for i, piece in enumerate(pieces)]


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of each one's values."""
    if not len(keys):
        return keys, values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(values[order], starts)


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that start at ``first`` and have these sizes."""
    return np.arange(sizes.sum()) + np.repeat(first - (np.cumsum(sizes) - sizes), sizes)


class Aligner:
    """Aligns words and remembers them.

    ``counts`` has a row per word: tokens of a, tokens of b, groups and links
    (-1 tokens where either side's bytes are not those of the text); ``texts``
    lists its groups; ``pairs`` from ``ends[i]`` to ``ends[i + 1]`` are the id pairs
    it links, with how often; ``uses`` tells how often texts had it.
    """

    def __init__(self, a_model: str, b_model: bytes):
        self.a = Tokenizer.from_str(a_model)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b_model)
        self.a_bytes, self.b_bytes = byte_level_tokens(self.a), piece_tokens(self.b)
        self.a_sizes = np.array(list(map(len, self.a_bytes)))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.marked = [f"{i}{mark}" for i in range(max(len(self.a_sizes), len(self.b_sizes))) for mark in MARKS]
        self.widths = np.array(list(map(len, self.marked)))
        splits = json.loads(a_model)["pre_tokenizer"] or {}
        self.by_word = (splits.get("type") == "ByteLevel" and splits.get("use_regex", True)
                        and not any(b" " in token.lstrip(b" ") for token in self.b_bytes))
        self.known: dict[str, int] = {}
        self.texts: list[str] = []
        self.counts = np.empty((0, 4), np.int64)
        self.pairs = np.empty((0, 2), np.int64)
        self.ends = np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)
        self.found: list[tuple[np.ndarray, ...]] = []

    def forget(self) -> None:
        """Once there are too many words or id pairs, keep the words used most, in half of the room."""
        if len(self.known) <= MEMORY and len(self.pairs) <= PAIR_MEMORY:
            return
        sizes = np.diff(self.ends)
        kept = np.argsort(-self.uses, kind="stable")[:MEMORY // 2]
        kept = np.sort(kept[np.cumsum(sizes[kept]) <= PAIR_MEMORY // 2])
        words = list(self.known)
        self.known = {words[i]: number for number, i in enumerate(kept.tolist())}
        self.texts = [self.texts[i] for i in kept.tolist()]
        self.counts, self.uses = self.counts[kept], self.uses[kept] // 2
        self.pairs = self.pairs[_ranges(self.ends[kept], sizes[kept])]
        self.ends = np.append(0, np.cumsum(sizes[kept]))

    def words(self, text: str) -> list[str]:
        return WORD_START.split(text) if self.by_word else [text]

    def learn(self, words: Iterable[str]) -> None:
        """Align the words that are not known yet, many at a time where a blank may stand between them."""
        missing = set(words).difference(self.known)
        plain = [word for word in missing if self.by_word and BLANK not in word and word.strip() == word]
        self.found = [(self.counts, self.pairs, self.ends)]
        for first in range(0, len(plain), BATCH):
            self._learn(plain[first:first + BATCH])
        for word in missing:
            if word not in self.known:
                self._learn([word])
        counts, pairs, sizes = zip(*self.found, strict=True)
        self.counts, self.pairs = np.concatenate(counts), np.concatenate(pairs)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate([sizes[0][:0], *sizes[1:]]))])
        self.uses = np.append(self.uses, np.zeros(len(self.texts) - len(self.uses), np.int64))
        self.found = []

    def _keep(self, words: list[str], texts: list[str], *found: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.texts), len(self.texts) + len(words)), strict=True))
        self.texts += texts
        self.found.append(found)

    def _learn(self, words: list[str]) -> None:
        """Align words in one go, as a text of their own; halve it where bytes do not come back."""
        text = " ".join(words)
        a_ids = self.a.encode_batch_fast([" " + text], add_special_tokens=False)[0].ids
        lines = [" ".join(words[i:i + LINE]) for i in range(0, len(words), LINE)]
        b_ids = list(chain.from_iterable(self.b.encode(lines, out_type=int, num_threads=1)))
        raw = b" " + text.encode()
        if (b"".join(map(self.a_bytes.__getitem__, a_ids)) != raw
                or b"".join(map(self.b_bytes.__getitem__, b_ids)) != raw):
            if len(words) == 1:
                self._keep(words, [""], np.full((1, 4), -1), np.empty((0, 2), np.int64), np.zeros(1, np.int64))
            else:
                self._learn(words[:len(words) // 2])
                self._learn(words[len(words) // 2:])
            return
        a_ids, b_ids = np.array(a_ids), np.array(b_ids)
        a_ends, b_ends = np.cumsum(self.a_sizes[a_ids]), np.cumsum(self.b_sizes[b_ids])
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        self._keep(words, *self._groups(a_ids, b_ids, a_ends, b_ends, word_ends))

    def _groups(self, a_ids: np.ndarray, b_ids: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray,
                word_ends: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Groups text, counts, id pairs and number of id pairs of every word, from the byte ends of its tokens."""
        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        word = np.searchsorted(word_ends, cuts)
        in_a, in_b = np.bincount(a_group), np.bincount(b_group)
        counts = np.stack([np.bincount(word, x, len(word_ends)) for x in (in_a, in_b, np.ones(len(cuts)), in_a * in_b)],
                          axis=1).astype(np.int64)

        order = np.argsort(np.append(2 * a_group, 2 * b_group + 1), kind="stable")
        marks = np.append(np.append(np.diff(a_group), 1) > 0, 2 * (np.append(np.diff(b_group), 1) > 0))
        marked = (np.append(a_ids, b_ids) * len(MARKS) + marks)[order]
        text = "".join(map(self.marked.__getitem__, marked.tolist()))
        sizes = np.bincount(word[np.append(a_group, b_group)[order]], self.widths[marked], len(word_ends))
        stops = np.cumsum(sizes.astype(np.int64))
        texts = [text[first:stop - 1] for first, stop in pairwise([0, *stops.tolist()])]

        a_keys, a_times = _sums(a_group * PAIR + a_ids, np.ones(len(a_ids), np.int64))
        b_keys, b_times = _sums(b_group * PAIR + b_ids, np.ones(len(b_ids), np.int64))
        group = a_keys // PAIR
        partners = np.bincount(b_keys // PAIR)
        b_at = _ranges((np.cumsum(partners) - partners)[group], partners[group])
        a_at = np.repeat(np.arange(len(a_keys)), partners[group])
        pairs = np.stack([a_keys[a_at] % PAIR * PAIR + b_keys[b_at] % PAIR, a_times[a_at] * b_times[b_at]], axis=1)
        return texts, counts, pairs, np.bincount(word[group[a_at]], minlength=len(word_ends))


@lru_cache(maxsize=1)
def kept_aligner(a_model: str, b_model: bytes) -> Aligner:
    """The aligner of two models, kept with its words for the next tasks of a Python worker."""
    return Aligner(a_model, b_model)


def align_chunk(aligner: Aligner, texts: list[str | None]) -> tuple[np.ndarray, list[str], list, list, np.ndarray,
                                                                    np.ndarray]:
    """Align some texts: their counts and groups, their links and the links' times, then the chunk's dictionary.

    A link is a place in the dictionary, whose entries are an id pair and the
    number of these texts that hold it.
    """
    aligner.forget()
    split = [aligner.words(text) if text else [] for text in texts]
    aligner.learn(chain.from_iterable(split))
    numbers = [list(map(aligner.known.__getitem__, words)) for words in split]
    broken = set(np.flatnonzero(aligner.counts[:, 0] < 0).tolist())
    if broken:
        numbers = [own if broken.isdisjoint(own) else [] for own in numbers]
    groups = [";".join(map(aligner.texts.__getitem__, own)) for own in numbers]
    sizes = np.array(list(map(len, numbers)), np.int64)
    flat = np.fromiter(chain.from_iterable(numbers), np.int64, int(sizes.sum()))
    aligner.uses += np.bincount(flat, minlength=len(aligner.uses))
    owner = np.repeat(np.arange(len(texts)), sizes)
    counts = np.stack([np.bincount(owner, x, len(texts)) for x in aligner.counts[flat].T], axis=1).astype(np.int64)

    used, times = _sums(owner * len(aligner.texts) + flat, np.ones(len(flat), np.int64))
    owner, word = np.divmod(used, max(1, len(aligner.texts)))
    lengths = (aligner.ends[1:] - aligner.ends[:-1])[word]
    entries = aligner.pairs[_ranges(aligner.ends[word], lengths)]
    pairs, place = np.unique(entries[:, 0], return_inverse=True)
    links, times = _sums(np.repeat(owner, lengths) * len(pairs) + place, np.repeat(times, lengths) * entries[:, 1])
    owner, link = np.divmod(links, max(1, len(pairs)))
    ends = np.searchsorted(owner, np.arange(1, len(texts)))
    return counts, groups, np.split(link, ends), np.split(times, ends), pairs, np.bincount(link, minlength=len(pairs))


def _align_rows(a_model: str, b_model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = kept_aligner(a_model, b_model)
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", CHUNK):
                texts = part.column("text").to_pylist()
                counts, groups, links, times, pairs, holders = align_chunk(aligner, texts)
                rest = [None] * (len(texts) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(texts), chunk)), part.column("doc_id"),
                     *map(pa.array, counts.T), pa.array(groups, pa.string()),
                     pa.array(links, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64())),
                     pa.array([pairs, *rest], pa.list_(pa.int64())), pa.array([holders, *rest], pa.list_(pa.int64()))],
                    names=[column.split()[0] for column in ALIGNED.split(", ")])
                chunk += 1

    return run


def _score(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts over the links of a chunk's documents."""
    count, best = np.zeros((2, 1 + max(counts["place"].to_pylist(), default=0)), np.int64)
    count[counts["place"]], best[counts["place"]] = counts["count"], counts["best"]
    sums = []
    for links, times in zip(docs["links"], docs["times"], strict=True):
        link, n = np.asarray(links.values, np.int64), np.asarray(times.values, np.int64)
        sums.append((int((n * best[link]).sum()), int((n * count[link]).sum())))
    n_best, count_sum = zip(*sums, strict=True) if sums else ((), ())
    columns = {name: docs[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    return pa.table(columns | {"n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64()),
                               "groups": docs["groups"]})


def align_texts(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Align the tokens of every whole text and write them to a table in a fresh shared folder.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``a_file``
    is the JSON file of a byte-level tokenizer, ``b_file`` a sentencepiece model
    with byte fallback; special tokens are ordinary text.  ``groups`` lists the
    groups in order as ``a1,a2|b1;a3|b2``, in token ids.  Texts that are null or
    empty, or whose tokens do not give back their bytes, have no tokens.
    """
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        align = _align_rows(a.read(), b.read())
    path = work_path(docs.sparkSession, "token_alignment")
    with session_setting(docs.sparkSession, ARROW_ROWS, str(CHUNK)):
        docs.select("doc_id", "text").mapInArrow(align, ALIGNED).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Per id pair: ``count`` (documents that link it) and ``best`` (1 where no pair of its a id has more)."""
    counts = (aligned.filter("pairs is not null")
              .select(F.explode(F.arrays_zip("pairs", "holders")).alias("entry"))
              .groupBy(F.col("entry.pairs").alias("pair")).agg(F.sum("entry.holders").alias("count"))
              .withColumn("a", F.shiftright("pair", 32)))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    return counts.join(highest, "a").select(
        "pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """How common each text's links are among all texts of ``align_texts``.

    Returns per row ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links with the highest count of their a id, ties included),
    ``count_sum`` (counts summed over the links) and ``groups``.  Repeated rows
    count as documents of their own; an empty table gives no rows.
    """
    counts = write_table(link_counts(aligned), work_path(aligned.sparkSession, "token_link_counts"))
    entries = (aligned.filter("pairs is not null")
               .select("chunk", F.posexplode("pairs").alias("place", "pair"))
               .join(counts, "pair").select(F.col("chunk").alias("of_chunk"), "place", "count", "best"))
    texts = aligned.select("chunk", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "times")
    return texts.groupBy("chunk").cogroup(entries.groupBy("of_chunk")).applyInArrow(_score, SCORED)


def alignment_report(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``score_links`` with a digest in place of the groups; texts without tokens have an empty one."""
    aligned = align_texts(docs, a_file, b_file)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return score_links(aligned.withColumn("groups", digest)).withColumnRenamed("groups", "groups_sha256")
