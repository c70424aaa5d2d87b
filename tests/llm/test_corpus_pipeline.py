import random
from collections import Counter

import corpus_pipeline
from tests.llm.made_up import words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def rows():
    """Made-up documents of which some have no id, others one id together; three rows come twice, one passage is in eight."""
    rng = random.Random(3)
    passage = words(rng, 30)
    texts = [f"{words(rng, 40)} {passage if i < 8 else ''} {words(rng, 40)}" for i in range(30)]
    ids = [None, None, None, 7, 7, 7, 1, 2, None, 9, 9, *range(20, 39)]
    found = [(i, t, "en", "web" if len(t) % 2 else None, len(t)) for i, t in zip(ids, texts)]
    return found + [found[0], found[3], found[12]], passage


def test_every_row_is_a_document_of_its_own(spark, tmp_path):
    given, passage = rows()
    stages = dict(corpus_pipeline.STAGES)

    def after(name, docs):
        found = stages[name](spark, spark.createDataFrame(docs, COLUMNS), str(tmp_path))
        assert found.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        return [tuple(r) for r in found.collect()]

    recognised = after("language", given)
    assert Counter(recognised) == Counter(given)
    single = after("near duplicates", recognised)
    assert Counter(single) == Counter(set(given))
    cleaned = after("repeated passages", single)
    assert Counter(r[0] for r in cleaned) == Counter(r[0] for r in single)
    assert sum(passage in r[1] for r in single) == 8 and sum(passage in r[1] for r in cleaned) == 1
    mixed = after("source mix", cleaned)
    assert not Counter(r[0] for r in mixed) - Counter(r[0] for r in cleaned)
    # Each of the two sources may end up to a block of 64 words off.
    assert abs(sum(len(r[1].split()) for r in mixed) - 1.5 * sum(len(r[1].split()) for r in cleaned)) <= 128
    packed = stages["packing"](spark, spark.createDataFrame(mixed, COLUMNS), str(tmp_path)).where("start = 0")
    assert Counter(r.doc_id for r in packed.collect()) == Counter(r[0] for r in mixed)
