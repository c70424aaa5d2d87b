import hashlib
import random

from strata.llm import warc

SCHEMA = "page_id long, url string, html string, payload string, digest string"


def pages():
    rng = random.Random(4)
    long = ["<p>" + "".join(rng.choice("abc é\n") for _ in range(1500)) for _ in range(4)]
    texts = [None, "", "short", "short", "x" * 999, "x" * 999, "x" * 1000, "x" * 1000, "P*M\x18\0\0\0\0" * 200, *long, long[0], long[0], "y" * 3_000_000]
    texts += [f"<html><body>page {i} of a site</body></html>" for i in range(60)]
    return [(i * 7 % 101, rng.choice([None, "http://a.b/c d\r\nX: y", "http://é.example/"]), t, "clash", "") for i, t in enumerate(texts)]


def test_round_trip(spark, scratch):
    rows = pages()
    got = warc.archived(spark.createDataFrame(rows, SCHEMA), scratch).collect()
    texts = {r[0]: (r[2] or "").encode() for r in rows}
    last = {}
    for page_id, text in texts.items():
        last[text] = max(page_id, last.get(text, page_id))
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.page_id]
        first = None if len(text) < 1000 or last[text] == r.page_id else last[text]
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(text), hashlib.sha1(text).hexdigest(), first)
        assert r.record_type == ("response" if first is None else "revisit")
        assert r.payload == (text if first is None else None)


def test_archives_start_with_their_dictionary(spark, scratch):
    import os

    folder = f"{scratch}/archives"
    warc.write_archives(spark.createDataFrame(pages(), SCHEMA), folder)
    files = [f"{folder}/{f}" for f in os.listdir(folder) if f.startswith("part-")]
    assert files
    for file in files:
        with open(file, "rb") as f:
            assert int.from_bytes(f.read(4), "little") == warc.DICTIONARY_FRAME


def test_no_pages(spark, scratch):
    assert warc.archived(spark.createDataFrame([], SCHEMA), scratch).count() == 0


def test_pages_that_share_an_id_keep_their_payloads(spark, scratch):
    copied, other = "c" * 1200, "o" * 1500
    rows = [(1, None, copied), (1, None, other), (2, None, copied), (2, None, copied), (None, None, copied), (None, None, None)]
    got = warc.archived(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch).collect()
    found = [(r.page_id, r.record_type, r.refers_to, None if r.payload is None else r.payload.decode()) for r in got]
    assert sorted(found, key=repr) == sorted([
        (1, "revisit", 2, None), (1, "response", None, other), (2, "response", None, copied), (2, "response", None, copied),
        (None, "response", None, copied), (None, "response", None, "")], key=repr)
