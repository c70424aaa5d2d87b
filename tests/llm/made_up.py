"""Small made-up documents for the tests of this folder."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, size string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abdeilmnorstuéß") for _ in range(rng.randint(1, 9))) for _ in range(n))


def documents(seed: int = 1) -> list[tuple]:
    """Plain, copied, edited, empty, null, tiny and long texts; some columns' names clash with operators' own."""
    rng = random.Random(seed)
    passage = words(rng, 30)
    texts = [words(rng, rng.randint(20, 120)) for _ in range(25)]
    texts += [texts[0], texts[0], texts[1] + " tail", "x" + texts[2], texts[3][:150] + " Middle " + texts[3][150:]]
    texts += [f"{words(rng, 5)} {passage} {words(rng, 9)}" for _ in range(6)]
    texts += [None, "", " \n\t ", "a", "a a a a a a a a a a a a", "ab" * 400, "ab" * 300 + "c", "日本語" * 40, "日本語" * 50,
              "same line\n" * 12, words(rng, 6000), "42 17 %% <|endoftext|> Ünï'll, don't... é"]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    sources = [None, "", "web", "books", "é"]
    return [(i, t, "en", sources[i % 5], None if t is None else len(t), "clash", None) for i, t in zip(ids, texts)]
