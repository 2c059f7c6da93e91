import gzip
import hashlib
import random

from tidemark.llm.web_archives import archive_pages, member, record, salvage, scan_archives, write_archives


def make(page_id, payload):
    return record("response", page_id, "https://example.org/", payload, hashlib.sha256(payload).hexdigest(), None)


def test_damaged_archives_lose_only_the_damaged_records():
    rng = random.Random(11)
    for squeeze in (member, bytes):
        records = [squeeze(make(i, rng.randbytes(rng.randint(0, 300)))) for i in range(30)]
        starts = [sum(map(len, records[:i])) for i in range(31)]
        whole = b"".join(records)
        assert [x[:3] for x in salvage(whole)] == [(*pair, None) for pair in zip(starts, starts[1:], strict=False)]
        for _ in range(60):
            hit = sorted(rng.sample(range(30), 2))
            data = bytearray(whole)
            for i in hit:
                at = rng.randrange(starts[i], starts[i + 1])
                data[at] ^= rng.randint(1, 255)
            found = list(salvage(bytes(data)))
            assert [(a, b) for (a, _, *_), (_, b, *_) in zip(found, found, strict=True)][0][0] == 0
            assert all(x[1] == y[0] for x, y in zip(found, found[1:], strict=False)) and found[-1][1] == len(data)
            good = {x[0] for x in found if x[2] is None}
            assert good >= {starts[i] for i in range(30) if i not in hit}


def test_missing_and_foreign_bytes_are_gaps():
    records = [member(make(i, b"page %d" % i)) for i in range(4)]
    data = records[0] + b"junk \x1f\x8b\x08 junk" + records[1] + records[2][:-20] + records[3] + b"tail"
    found = [(x[2] is None, x[3].get("warc-record-id")) for x in salvage(data)]
    assert found == [(True, "<urn:page:0>"), (False, None), (True, "<urn:page:1>"), (False, None),
                     (True, "<urn:page:3>"), (False, None)]
    assert list(salvage(b"")) == []


def test_pages_come_back(spark):
    long, same = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 100_000, "<html>" + "same " * 40
    rows = [(1, "u1", None), (2, None, ""), (3, "u\r\n3", long), (4, "u4", same), (5, "u5", same), (5, "u5", same),
            (None, "u6", same), (7, "u7", "short"), (8, "u8", "short"), (9, "", same + "\0")]
    pages = spark.createDataFrame([(*row, "x") for row in rows], "page_id long, url string, html string, digest string")
    records, gaps = archive_pages(pages)
    found = sorted((tuple(r) for r in records.collect()), key=lambda r: (r[0] or 0, r[3]))
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        again = html == same and page_id == 5
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response",
                         4 if again else None, url.replace("\r\n", "%0D%0A") if url else None))
    assert found == sorted(expected, key=lambda r: (r[0] or 0, r[3]))
    assert gaps.count() == 0
    assert archive_pages(pages.limit(0))[0].count() == 0


def test_archives_are_plain_gzip_files(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(50)], "page_id long, url string, html string")
    write_archives(pages, f"{tmp_path}/archives")
    texts = [gzip.decompress(path.read_bytes()) for path in (tmp_path / "archives").glob("part-*")]
    assert sum(text.count(b"WARC/1.1\r\n") for text in texts) == 50
    payloads = {bytes(r.payload) for r in scan_archives(spark, f"{tmp_path}/archives").collect()}
    assert payloads == {b"page %d" % i for i in range(50)}
