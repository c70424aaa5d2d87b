from strata.llm import quality
from tests.llm.made_up import SCHEMA, documents


def counts(text):
    words = (text or "").encode().split()
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)} if len(words) < 2000 else set()
    lines = [x for x in (text or "").encode().split(b"\n") if x.split()]
    n = len(words)
    return (n, sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside), n < 10 or 100 * len(inside) > 20 * n)


def test_counts_and_verdicts(spark):
    rows = documents() + [(700, "one two three four five six " * 2 + "# | & seven eight", "", "", 0, "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: tuple(r) for r in quality.judge(docs, quality.RULES).collect()}
    for doc_id, text, *_ in rows:
        assert got[doc_id][1:7] == counts(text)
        base_failed, kept, broken = got[doc_id][6:]
        assert kept == (not base_failed and not any(r.rejects(quality.Text(text)) for r in quality.RULES))
        assert (broken is not None) == (not base_failed and not kept)


def test_order_changes_no_verdict(spark):
    docs = spark.createDataFrame(documents(3), SCHEMA)
    ordered = quality.order_rules(docs)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in quality.RULES)
    verdicts = [{(r.doc_id, r.kept) for r in quality.judge(docs, rules).collect()} for rules in (ordered, ordered[::-1])]
    assert verdicts[0] == verdicts[1]


def test_repeated_runs_with_many_different_words():
    words = [f"w{i}" for i in range(9000)]
    assert quality.Text(" ".join(words + words[100:107])).repeated_words() == 14


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert quality.judge(docs, quality.order_rules(docs)).count() == 0


def test_prose_without_spaces_passes():
    # Sentences made up for the test.
    chinese = "今天早上我們沿著河邊慢慢地走到市場去買新鮮的蔬菜和水果然後回家做飯。 " * 2
    thai = "เมื่อเช้านี้เราเดินเลียบแม่น้ำไปตลาดเพื่อซื้อผักและผลไม้สด แล้วกลับบ้านมาทำอาหารกลางวันด้วยกัน"
    length = next(r for r in quality.RULES if r.name == "word length")
    assert not length.rejects(quality.Text(chinese)) and not length.rejects(quality.Text(thai))
    assert length.rejects(quality.Text("x" * 50 + " " + "é" * 30)) and length.rejects(quality.Text("a b c d"))


def test_rules_are_timed_on_texts_that_pass_the_base(spark):
    texts = ["too short"] * 40 + [" ".join(f"word{i}{j}" for j in range(12)) for i in range(5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    short = quality.Rule("short", lambda t: len(t.words) < 5)
    some = quality.Rule("some", lambda t: b"word3" in t.data)
    assert [r.name for r in quality.order_rules(docs, (short, some))] == ["some", "short"]
