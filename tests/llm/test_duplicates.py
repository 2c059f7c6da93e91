import hashlib

import numpy as np

from tidemark.llm.components import connected_components
from tidemark.llm.exact_duplicates import ask_filter, build_filter, exact_duplicates
from tidemark.llm.near_duplicates import NearDuplicateSettings, near_duplicates

SCHEMA = "doc_id long, text string, kept string"


def texts(count, words, edits):
    """Made-up near copies of one text; copy i has i % (edits + 1) words changed."""
    rng = np.random.default_rng(3)
    base = [f"w{n}" for n in rng.integers(0, 10_000, words)]
    rows = []
    for i in range(count):
        copy = list(base)
        for k in rng.choice(words, i % (edits + 1), replace=False):
            copy[k] = f"x{i}y{k}"
        rows.append(" ".join(copy))
    return rows


def brute_groups(docs, size, pct):
    sets = {}
    for doc_id, text in docs:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= pct * (len(sets[a]) + len(sets[b]) - shared) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group, {k: len(v) for k, v in sets.items()}


def test_near_duplicates_equal_brute_force(spark):
    rows = list(enumerate(texts(60, 120, 8) + texts(5, 30, 1)[:2] + ["one two", "One  two", "one", "", None, " \t"]))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    found = near_duplicates(docs, NearDuplicateSettings(shingle_words=4)).collect()
    groups, sizes = brute_groups(rows, 4, 80)
    assert {r.doc_id: r.component_id for r in found} == groups
    assert {r.doc_id: r.n_shingles for r in found} == sizes
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_one_large_group_of_near_copies_is_settled_without_stars(spark):
    """Copies of 3 related texts, many of them just below the similarity."""
    first = texts(1, 100, 0)[0].split()
    rows = []
    for base in range(3):
        words = [f"b{base}" if k % 9 == base and base else word for k, word in enumerate(first)]
        for i in range(50):
            rows.append(" ".join(f"e{base} {i}" if k % 25 == i % 25 and k // 25 < i % 5 else word
                                 for k, word in enumerate(words)))
    rows = list(enumerate(rows))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)
    groups, _ = brute_groups(rows, 4, 80)
    assert 3 <= len(set(groups.values())) < 100
    for rounds in (0, 1):
        found = near_duplicates(docs, NearDuplicateSettings(shingle_words=4, star_rounds=rounds)).collect()
        assert {r.doc_id: r.component_id for r in found} == groups


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_chain_and_a_star(spark, tmp_path):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    labels = connected_components(spark.createDataFrame(edges, "a long, b long"), str(tmp_path / "steps"))
    assert {r.node: r.component for r in labels.collect()} == (
        {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)})


def test_filter_knows_its_keys_and_few_others():
    rng = np.random.default_rng(1)
    for n in (1, 2, 3, 50, 20_000):
        keys = rng.integers(0, 2**63, n, dtype=np.uint64)
        fuse = build_filter(keys)
        assert ask_filter(fuse, keys).all()
        assert ask_filter(fuse, rng.integers(0, 2**63, 20_000, dtype=np.uint64)).mean() < 0.01


def test_exact_duplicates_within_and_across(spark):
    old = [(1, "a", "x"), (2, "b", "x"), (3, None, "x"), (4, "c", "x")]
    new = [(5, "a", "x"), (6, "a", "x"), (7, "", "x"), (8, "d", "x"), (9, "A", "x")]
    found = exact_duplicates(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found} == {
        1: (6, 3, False), 5: (6, 3, False), 6: (6, 3, True), 3: (7, 2, False), 7: (7, 2, True),
        2: (2, 1, True), 4: (4, 1, True), 8: (8, 1, True), 9: (9, 1, True)}
    assert {r.doc_id: r.text_sha256 for r in found}[3] == hashlib.sha256(b"").hexdigest()
    nothing = spark.createDataFrame([], SCHEMA)
    assert exact_duplicates(nothing, nothing).count() == 0
    assert exact_duplicates(nothing, spark.createDataFrame(new, SCHEMA)).count() == len(new)
