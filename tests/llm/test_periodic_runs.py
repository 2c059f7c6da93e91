import random

import numpy as np

from tidemark.llm.periodic_runs import Powers, SquareCatchers, periodic_runs, run_report


def brute_runs(words, exponent, least):
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, exponent * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force_also_when_words_arrive_in_parts():
    rng = random.Random(5)
    powers = Powers()
    for _ in range(1500):
        n = rng.randint(0, 60)
        words = [rng.randint(0, rng.choice([1, 2, 4])) for _ in range(n)]
        if n and rng.random() < 0.5:
            first, period = rng.randrange(n), rng.randint(1, 9)
            words = [words[i] if i < first else words[first + (i - first) % period] for i in range(n)]
        whole, parts = SquareCatchers(powers), SquareCatchers(powers)
        numbers = np.array([w * 7919 + 3 for w in words], np.uint64)
        whole.append(numbers)
        at = 0
        while at < n:
            step = rng.randint(1, 8)
            parts.append(numbers[at:at + step])
            at += step
        for exponent, least in ((2, 2), (4, 6)):
            expected = brute_runs(words, exponent, least)
            assert whole.runs(exponent, least) == expected
            assert parts.runs(exponent, least) == expected


def test_words_whose_sums_collide_are_told_apart():
    """Thue-Morse words: blocks of 2^11 words and their complements have equal polynomial hashes."""
    words = np.array([bin(i).count("1") % 2 for i in range(1 << 14)], np.uint64)
    catchers = SquareCatchers()
    catchers.append(words)
    assert catchers.runs(4, 6) == []


def test_odd_rows(spark):
    long_text = "a b c " * 40_000
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, " \t\n", None), (4, "x " * 6, "x"), (4, "x " * 6, "x"), (None, "x x x x x", "x"),
         (5, long_text, "x"), (6, "é é é é é é end", "x")],
        "doc_id long, text string, runs string")
    found = {(r.doc_id, r.n_words): (r.runs, r.collapsed) for r in periodic_runs(docs).collect()}
    assert found[1, 0] == found[2, 0] == found[3, 0] == ([], "")
    assert found[4, 6] == ([(0, 6, 1)], "x")
    assert found[None, 5] == ([], "x x x x x")
    assert found[5, 120_000] == ([(0, 120_000, 3)], "a b c")
    assert found[6, 7] == ([(0, 6, 1)], "é end")
    assert periodic_runs(docs).count() == 8
    assert periodic_runs(docs.limit(0)).count() == 0


def test_report_names_the_strongest_run(spark):
    docs = spark.createDataFrame([(1, "a b a b a b a b " + "c " * 7 + "d " * 7), (2, "plain")], "doc_id long, text string")
    first, second = run_report(periodic_runs(docs)).orderBy("doc_id").collect()
    assert first[:6] == (1, 3, 8, 7, 1, 7000)
    assert second[:6] == (2, 0, None, None, None, None)
