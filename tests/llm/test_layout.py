import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tidemark.llm import token_files
from tidemark.llm.sequence_packing import PackingSettings, pack_sequences
from tidemark.llm.source_mixing import fill_targets, highest_quotients, mix_sources
from tidemark.llm.token_files import WordEncoder, count_tokens, tokenize_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, source string, size string"


def test_highest_quotients_equal_dealing_one_by_one():
    for claims, seats in (([5, 3, 1], 9), ([1000, 1, 1], 50), ([7.5] * 80, 333), ([0, 2], 3)):
        won = [0] * len(claims)
        for _ in range(seats):
            won[max(range(len(claims)), key=lambda i: (claims[i] / (2 * won[i] + 1), -i))] += 1
        assert highest_quotients(claims, seats) == won


def test_excess_over_twice_a_size_is_shared_again():
    assert fill_targets([100, 10, 100], [3, 1, 2], 300, 2) == [168, 20, 112]


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 90), "abc"[i % 3] if i % 10 else None, "x") for i in range(900)]
    docs = spark.createDataFrame([*rows, (-1, None, "empty", "x")], SCHEMA)
    found = mix_sources(docs).collect()
    assert {r.doc_id: r.taken for r in found} == {r.doc_id: r.taken for r in mix_sources(docs).collect()}
    for source in ("a", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 64
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    assert mix_sources(docs.limit(0)).count() == 0


def test_small_sources_get_their_words(spark):
    rows = [(i, "w " * 100, "big", "x") for i in range(300)] + [(-1, "seven words make up this whole source", "tiny", "x"),
                                                              (None, "w " * 40, "none", "x"), (None, "w " * 9, "none", "x")]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    for source in ("big", "tiny", "none"):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.15 * own[0].target


def test_packing_places_every_token_once(spark):
    rows = [(i, "w " * (i * 7 % 900), None, None) for i in range(300)] + [(999, "w " * 10_000, None, None),
                                                                         (1000, None, None, None)]
    lengths = count_tokens(spark.createDataFrame(rows, SCHEMA), TOKENIZER)
    pieces = pack_sequences(lengths, PackingSettings(shard_pieces=100)).collect()
    placed, sequences = {}, {}
    for p in pieces:
        placed.setdefault(p.doc_id, []).append((p.doc_offset, p.length))
        sequences.setdefault(p.sequence_id, []).append((p.sequence_offset, p.length, p.capacity))
    for doc_id, n in lengths.collect():
        at = 0
        for offset, length in sorted(placed[doc_id]):
            assert offset == at
            at += length
        assert at == n
    for spans in sequences.values():
        at = 0
        for offset, length, capacity in sorted(spans):
            assert offset == at
            at += length
        assert at <= capacity
        assert capacity == min(c for c in PackingSettings().capacities if c >= at)
    assert pack_sequences(lengths.limit(0)).count() == 0


def test_token_files_equal_direct_encoding(spark):
    texts = ["Hello, World... it's 12 o'clock!", "", None, "É́  nbsp \x1c İstanbul ΟΔΟΣ", "a<|endoftext|>b",
             "ﬁn ½ x²  café", "word " * 5_000]
    docs = spark.createDataFrame([(9 - i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in tokenize_documents(docs, TOKENIZER).collect()}
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, TOKENIZER).collect()} == {
        i: r.n_tokens for i, r in found.items()}
    tokenizer, start = Tokenizer.from_file(TOKENIZER), 0
    for i in reversed(range(len(texts))):
        ids = np.array(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1], "<u4")
        row = found[9 - i]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_encoder_outlives_a_task_and_forgets_rare_words(monkeypatch):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    encoder = token_files.word_encoder(tokenizer.to_str())
    assert token_files.word_encoder(tokenizer.to_str()) is encoder
    monkeypatch.setattr(token_files, "MEMORY", 10)
    for first in range(0, 60, 6):
        texts = [f"common word{'abcdefgh'[i % 8] * i}, and {i}" for i in range(first, first + 6)]
        found = encoder.ids([text.encode() for text in texts])
        assert [x.tolist() for x in found] == [tokenizer.encode(x, add_special_tokens=False).ids for x in texts]
        assert len(encoder.words) <= 10 + 4 * len(texts)


def test_words_have_the_ids_of_whole_texts():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = ["a", "B", "É", "İ", "Σ", "ẞ", "你", "क़", "K", "'s", "'", "***", "...", "23", "²", "\u0301", "=",
              "<|endoftext|>", "ﬁ", "😀", " ", "\n", "\xa0", "\x1c"]
    rng = random.Random(3)
    texts = ["aक़ b", *("".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(3000))]
    found = WordEncoder(tokenizer).ids([text.encode() for text in texts])
    assert [ids.tolist() for ids in found] == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
