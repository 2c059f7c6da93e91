import random
import re

from pyspark.sql import functions as F

from tidemark.llm.html_extraction import fit_extraction, main_text
from tidemark.llm.license_scan import COMMONS, LICENSES, OTHER_NAMES, SENTENCES, scan_licenses
from tidemark.llm.quality_ranking import rank_quality
from tidemark.llm.quality_rules import CELLS, apply_quality_rules, choose_cutoff, most_rejections, text_counts
from tidemark.llm.toxicity import learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, score string"


def made_up_documents(spark):
    """Invented texts: every fifth is shouted, every seventh holds an invented insult."""
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(400)]
    docs, labels = [], []
    for i in range(700):
        text = rng.choices(words, k=rng.randint(20, 80))
        if i % 7 == 0:
            text[5:5] = ["zorgblat"] * 2
        text = " ".join(text)
        docs.append((i, text.upper() + "!!" if i % 5 == 0 else text, "x"))
        labels.append((i, int(i % 5 != 0), int(i % 7 == 0)))
    docs += [(1000, None, None), (1001, "", "x"), (1002, "word " * 30_000, "x")]
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_scores_hold_on_documents_kept_out_of_training(spark):
    docs, labels = made_up_documents(spark)
    for score, label in ((rank_quality, "quality"), (score_toxicity, "toxic")):
        found = score(docs, labels)
        assert found.count() == docs.count()
        assert found.filter("score is null or score < 0 or score > 1").count() == 0
        held = found.filter("held_out").join(labels, "doc_id")
        assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] > 0.97
        assert score(docs, labels.limit(0)).count() == docs.count()
        assert score(docs.limit(0), labels).count() == 0


def test_toxicity_depends_on_the_worst_passage_not_on_length(spark):
    docs, labels = made_up_documents(spark)
    rows = docs.join(labels, "doc_id").orderBy("doc_id").collect()
    model = learn_toxicity(docs, labels)

    def score(text):
        return model.score(model.surplus(text, {}))

    clean = [row.text for row in rows if not row.toxic][:50]
    assert all(abs(score(text) - score(" ".join([text] * 25))) < 1e-9 for text in clean)
    assert score(" ".join(clean)) < 0.7 <= score(" ".join([*clean, "zorgblat zorgblat", *clean]))


def test_toxicity_learns_from_labels_outside_the_sample(spark):
    docs, labels = made_up_documents(spark)
    found = score_toxicity(docs, labels, sample_rows=5).filter("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0] > 0.97


def test_quality_counts_of_whole_texts(spark):
    rows = [(1, "a b c d e a b c d e", None), (2, "x\nx\n \ny x", None), (3, None, None), (4, "#a |b é", None)]
    found = {r.doc_id: r for r in text_counts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i].n_repeat_words for i in (1, 2, 3, 4)] == [10, 0, 0, 0]
    assert (found[2].n_dup_lines, found[2].n_words) == (1, 4)
    assert (found[4].n_symbols, found[4].word_chars) == (2, 5)


def test_binomial_bound_and_cutoffs():
    assert most_rejections(298, 0.01, 0.05) == -1 and most_rejections(299, 0.01, 0.05) == 0
    good, poor = {0: 9_990, 300: 10}, {400: 50, 0: 5}
    assert choose_cutoff(good, poor, 0.01, 0.01) == 400
    assert choose_cutoff({0: 20}, poor, 0.01, 0.01) == CELLS + 1


def test_quality_rules_keep_clean_texts(spark):
    docs, labels = made_up_documents(spark)
    found = apply_quality_rules(docs, labels).join(labels, "doc_id")
    assert found.filter("quality = 1 and not kept").count() == 0


def test_licenses_by_phrase_and_rule(spark):
    rows = [(1, "See the GNU\n General-Public  License, version 3. mit licenses MIT license", None),
            (2, "Licensed under CC BY-NC 4.0.", None), (3, None, None), (4, "Klicense ago", None),
            (5, "GNU Lesser General Public License v2.1", None),
            (6, "SPDX-License-Identifier: Apache-2.0", None)]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 2, 10, "gpl,mit")
    assert (found[2].base_labels, found[2].labels) == ("cc-by", "cc-by,cc-by-nc")
    assert (found[3].n_words, found[3].n_base, found[3].first_word, found[3].labels) == (0, 0, None, "")
    assert (found[5].labels, found[6].labels) == ("lgpl", "apache")


def spelled_out(pattern):
    """Texts that a pattern matches: each choice of each group."""
    group = re.search(r"\(\?:([^()]*)\)(\??)", pattern)
    if group is None:
        return [pattern.replace("[- ]", "-").replace(",?", ",").replace("\\.", ".")]
    choices = group[1].split("|") + [""] * bool(group[2])
    return [text for choice in choices for text in spelled_out(pattern[:group.start()] + choice + pattern[group.end():])]


def test_every_license_rule_finds_its_texts_also_in_comments(spark):
    names = [(label, name) for label, (_, name, _) in LICENSES.items()] + [(label, name) for label, _, name in OTHER_NAMES]
    cases = [(label, f"{text} license") for label, name in names for text in spelled_out(name)]
    cases += [(label, text) for label, _, pattern in (*COMMONS, *SENTENCES) for text in spelled_out(pattern)]
    cases += [(label, f"{mark} " + text.replace(" ", f"\n{mark} ")) for label, text in cases for mark in (" *", "#", "//")]
    docs = spark.createDataFrame([(i, text, None) for i, (_, text) in enumerate(cases)], SCHEMA)
    found = {row.doc_id: row.labels.split(",") for row in scan_licenses(docs).collect()}
    assert [case for i, case in enumerate(cases) if case[0] not in found[i]] == []


def test_main_text_of_a_page_with_boilerplate():
    # Made-up page.
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header>Site name</header>"
            "<nav><a href=/>Home</a></nav><div class='cookie-notice'>We use cookies here</div>"
            "<div class=content><h1>Fish &amp; chips</h1><p>One <b>two</b>\n three.</p>"
            "<div class='ad'>Buy now</div><p>Last.</p></div>"
            "<section id=comments><p>First comment, very long and quite angry about fish</p></section>"
            "<aside>Related things</aside><form>Your mail</form><footer>Imprint</footer></body></html>")
    assert main_text(page, fit_extraction([])) == "Fish & chips\n\nOne two three.\n\nLast."
    marked = "<nav><ul><li><a>Menu of pages</a></li></ul></nav><article><h1>Title</h1><p>Text of it.</p></article>"
    listed = "<nav>Menu</nav><div><p>Some text here.</p><ul><li><a href=x>A link</a></li></ul></div><footer>End</footer>"
    assert main_text(listed, fit_extraction([marked] * 50)) == "Some text here.\n\nA link"
    assert main_text(page, fit_extraction([marked] * 50)) == "Fish & chips\n\nOne two three.\n\nLast."
    wrapped = ("<body class='has-sidebar'><form><div id='content-with-ads'><nav>Menu</nav><p>Text of the page.</p>"
               "<div class='sidebar'>Side</div></div></form></body>")
    assert main_text(wrapped, fit_extraction([])) == "Text of the page." == main_text(wrapped, fit_extraction([marked] * 50))
    links = "<div class=top><ul>" + "<li><a href=x>Link</a></li>" * 9 + "</ul></div><div><p>Some text here.</p></div>"
    assert main_text(links, fit_extraction([marked] * 50)) == "Some text here."
    assert main_text(None, fit_extraction([])) == "" == main_text("<nav>x</nav>", fit_extraction([]))
