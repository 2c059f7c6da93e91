from pathlib import Path

import pytest

from corpus_pipeline import drop_exact_copies, drop_near_copies, mix, run


@pytest.mark.parametrize("stage, kept_id", [(drop_exact_copies, 9), (drop_near_copies, 4)])
def test_copies_go_and_unique_texts_stay_whatever_their_ids(spark, stage, kept_id):
    rows = [(1, "one text that came twice", "a"), (1, "one text that came twice", "a"),
            (None, "a text without an id", "b"), (None, "another one without an id", "b"),
            (2, "first text of a shared id", "a"), (2, "quite different words under it", "c")]
    schema = "doc_id long, text string, source string"
    copies = [(9, "a text under two ids", "a"), (4, "a text under two ids", "a")]
    docs = spark.createDataFrame(copies + rows, schema)
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(map(str, found.collect())) == sorted(
        map(str, docs.filter(f"doc_id is null or doc_id < 3 or doc_id = {kept_id}").distinct().collect()))


def test_mixing_counts_rows_with_shared_or_missing_ids_one_by_one(spark):
    rows = [(1, "w " * 50, "a", 7), (1, "v " * 70, "a", 8), (None, "u " * 60, "a", 9), (None, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    found = mix(spark, docs, "")
    assert found.columns == docs.columns
    taken = [r.copies for r in found.collect()]
    assert set(taken) <= {7, 8, 9} and 4 <= len(taken) <= 6 and all(taken.count(c) <= 2 for c in (7, 8, 9))


@pytest.mark.parametrize("clean", [40, 0])
def test_all_stages(spark, tmp_path, clean):
    """Made-up documents: clean ones, copies of them, insults, and a long text."""
    letters = "aeioulnrst"
    words = [a + b + c for a in letters for b in letters for c in letters]
    texts = [" ".join(words[(i * 17 + j * j) % 1000] for j in range(30 + i)) for i in range(clean)]
    rows = [(i, text, "ab"[i % 2], len(text), 0) for i, text in enumerate(texts + texts[:5])]
    if clean:
        rows += [(100 + i, f"{text} zwqxk zwqxk zwqxk", "a", 1, 1) for i, text in enumerate(texts)]
        rows += [(200, " ".join(words * 9), "b", 1, 0), (None, "text without an id", "b", 1, 0), (201, None, None, None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, toxic int")
    table.drop("toxic").write.parquet(f"{tmp_path}/documents.parquet")
    table.filter("doc_id is not null").selectExpr("doc_id", "1 as quality", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = run(spark, str(tmp_path)).collect()
    placed = {p.doc_id for p in pieces}
    assert not placed & set(range(100, 140))
    if clean:
        assert 200 in placed and len(placed & set(range(clean + 5))) >= clean // 2
        assert not any({i, clean + i} <= placed for i in range(5))
        assert all(p.sequence_offset + p.length <= p.capacity <= 4_096 for p in pieces)
    else:
        assert not pieces


def test_mixing_stores_no_second_copy_of_the_texts(spark, tmp_path):
    """Made-up texts of random words, which do not compress."""
    docs = spark.range(400).selectExpr("id % 300 as doc_id", "array_join(transform(sequence(1, 50), i -> uuid()), ' ') as text",
                                       "if(id % 3 = 0, 'a', 'b') as source")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))

    def stored() -> int:
        return sum(f.stat().st_size for f in folder.rglob("*.parquet"))

    before = stored()
    found = mix(spark, docs, "").collect()
    assert stored() - before < docs.selectExpr("sum(length(text))").first()[0] / 10
    assert 500 < len(found) < 700 and set(found) <= set(docs.collect())
