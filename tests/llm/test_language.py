import random

from strata.llm import language

# Made-up languages: each has its own common syllables.
SYLLABLES = {"aa": "ka lo mi tu ra".split(), "bb": "sch ung ein ver lich".split(), "cc": "ção nho as os é".split()}


def texts(lang, n, seed):
    rng = random.Random(seed)
    return [" ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 80))) for _ in range(n)]


def test_held_out_accuracy_and_rejection(spark):
    train = [(i, t, lang, "clash") for lang in SYLLABLES for i, t in enumerate(texts(lang, 150, lang))]
    train += [(900, None, "aa", ""), (901, "ka lo", None, "")]
    model = language.learn(spark.createDataFrame(train, "doc_id long, text string, lang string, score string"))
    assert model.languages == sorted(SYLLABLES)
    fresh = [(i, t, lang) for lang in SYLLABLES for i, t in enumerate(texts(lang, 60, lang + "new"))]
    got = language.identify(spark.createDataFrame(fresh, "doc_id long, text string, lang_pred string"), model).collect()
    assert sum(g.lang_pred == f[2] for g, f in zip(got, fresh)) >= 0.97 * len(fresh)
    assert all(0 <= g.score <= 1 for g in got)
    assert sum(g.accepted for g in got) >= 0.9 * len(fresh)


def _accepted(model, found):
    return sum(model.predict(t)[2] for t in found) / len(found)


def test_a_language_that_was_not_learned_is_rejected():
    model = language.train(texts("aa", 300, 1) + texts("bb", 300, 2), ["aa"] * 300 + ["bb"] * 300)
    assert _accepted(model, texts("cc", 200, 3)) <= 0.05
    assert _accepted(model, texts("aa", 200, 4) + texts("bb", 200, 5)) >= 0.95


def test_wrong_labels_do_not_reject_clean_texts():
    # Three in a hundred labels are wrong on purpose.
    labels = [("bb" if lang == "aa" else "aa") if i % 33 == 0 else lang for lang in ("aa", "bb") for i in range(300)]
    model = language.train(texts("aa", 300, 1) + texts("bb", 300, 2), labels)
    assert _accepted(model, texts("aa", 200, 4) + texts("bb", 200, 5)) >= 0.95
    assert _accepted(model, texts("cc", 200, 3)) <= 0.05


def test_texts_without_letters_are_undetermined(spark):
    model = language.train(texts("aa", 60, 1) + texts("bb", 60, 2), ["aa"] * 60 + ["bb"] * 60)
    rows = [(1, None), (2, ""), (3, "12 -- 7 %_"), (4, "é"), (5, "ka" * 1_500_000)]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and not any(got[i].accepted for i in (1, 2, 3))
    assert got[4].lang_pred in ("aa", "bb") and got[5].lang_pred == "aa"


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.learn(empty)
    assert language.identify(spark.createDataFrame([(1, "abc")], "doc_id long, text string"), model).first().lang_pred == "und"
    assert language.identify(empty, model).count() == 0


def test_numerals_are_no_letters():
    model = language.train(["the cat sat", "le chat noir"] * 40, ["en", "fr"] * 40)
    assert model.predict("½ ² ① 42 _")[0] == language.UNDETERMINED and model.predict("½ a")[0] in ("en", "fr")
