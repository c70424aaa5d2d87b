import os

from strata.llm import token_counts
from tests.llm.made_up import SCHEMA, documents


def longest_first(word, known):
    count = at = 0
    while at < len(word):
        at += next(n for n in range(len(word) - at, 0, -1) if word[at:at + n] in known)
        count += 1
    return count


def test_automaton_equals_longest_match():
    known = [bytes([b]) for b in range(256)] + [b"ab", b"abcde", b"bcd", b"cdx", b"dx", b"xyzxyz", b"yz"]
    counter = token_counts.PieceCounter(known)
    words = [b"abcdx", b"abcdex", b"xyzxyab", b"a", b"bcdabcd", b"xyzxyzxyz", bytes(range(256)), b"abcd"]
    assert counter.count(words).tolist() == [longest_first(w, set(known)) for w in words]
    assert counter.count([]).tolist() == []


def test_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    known = set(token_counts.vocabulary(path))
    rows = documents()
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(spark.createDataFrame(rows, SCHEMA), path).collect()}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        assert got[doc_id] == (len(words), sum(longest_first(b" " + w, known) for w in words))
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA), path).count() == 0
