import os
import random
from collections import Counter
from itertools import accumulate

import pytest

from tidemark.llm.token_alignment import Aligner, align_chunk, align_texts, score_links

PIECES = ["a", "b", "the", " ", "  ", "\n", "\t", "é", "ö", "你", "😀", " ", "　", "1", "23", ".", ",", "!!",
          "'s", "<|endoftext|>", "</s>", "<0x41>", "▁", "\x1c", "​", "\r\n", " \n"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def aligner(files):
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        return Aligner(a.read(), b.read())


def brute_groups(aligner, text):
    """Groups of a whole text, cut where the decoded bytes of both sides end together."""
    if not text:
        return ""
    a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    left, right = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
    if not b"".join(left) == b"".join(right) == b" " + text.encode():
        return ""
    ends = dict(zip(accumulate(map(len, left)), range(1, len(a) + 1)))
    groups, a0, b0 = [], 0, 0
    for i, end in enumerate(accumulate(map(len, right)), 1):
        if end in ends:
            groups.append(",".join(map(str, a[a0:ends[end]])) + "|" + ",".join(map(str, b[b0:i])))
            a0, b0 = ends[end], i
    return ";".join(groups)


def test_groups_equal_those_of_whole_texts(aligner):
    rng = random.Random(7)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(4000)]
    for i in range(0, len(texts), 500):
        found = align_chunk(aligner, texts[i:i + 500])[1]
        assert found == [brute_groups(aligner, text) for text in texts[i:i + 500]]


def test_link_counts_equal_brute_force(spark, files, aligner):
    rows = [(1, "The cat sat on the mat"), (2, "the cat 你好 the"), (3, None), (4, ""), (5, "the▁"), (None, "the cat"),
            (7, "thecatthecat unbelievable"), (7, "thecatthecat unbelievable"), (8, "the mat " * 20_000)]
    docs = spark.createDataFrame([(i, text, 1) for i, text in rows], "doc_id long, text string, n_links int")
    links = {}
    for i, text in rows:
        pairs = Counter()
        for group in filter(None, brute_groups(aligner, text).split(";")):
            a, b = (side.split(",") for side in group.split("|"))
            pairs.update((x, y) for x in a for y in b)
        links.setdefault(i, []).append(pairs)
    count = Counter(pair for found in links.values() for pairs in found for pair in pairs)
    best = {}
    for (a, _), n in count.items():
        best[a] = max(n, best.get(a, 0))
    result = score_links(align_texts(docs.repartition(3), *files)).collect()
    assert len(result) == len(rows)
    for row in result:
        pairs = links[row.doc_id][0]
        assert row.n_links == sum(pairs.values())
        assert row.count_sum == sum(n * count[pair] for pair, n in pairs.items())
        assert row.n_best == sum(n for pair, n in pairs.items() if count[pair] == best[pair[0]])
        assert row.n_groups == (row.groups.count(";") + 1 if row.groups else 0)
    assert score_links(align_texts(docs.limit(0), *files)).count() == 0


def test_used_words_stay_known(aligner, monkeypatch):
    monkeypatch.setattr("tidemark.llm.token_alignment.MEMORY", 40)
    texts = [f"the cat {'q' * i}, naïve 你好" for i in range(1, 120)]
    groups = []
    for i in range(0, len(texts), 20):
        groups += align_chunk(aligner, texts[i:i + 20])[1]
        assert {"the", "cat", "naïve"} <= aligner.known.keys()
        aligner.forget()
        assert {"the", "cat", "naïve"} <= aligner.known.keys()
        assert len(aligner.known) <= 40
    assert groups == [brute_groups(aligner, text) for text in texts]
