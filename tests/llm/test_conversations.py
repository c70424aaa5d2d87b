import hashlib
import random
from itertools import product

import numpy as np
import pytest

from strata.llm import conversations
from strata.llm.conversations import AGAIN, ASSISTANT, BLANK, CUT, FINE, OTHER, SYSTEM, USER

ROLES = {SYSTEM: "s", USER: "u", ASSISTANT: "a", OTHER: "x"}


def cheapest(codes):
    """(cost, audit) by trying edits turn by turn, keeping the best audit for every string of roles' last letter."""
    def may_follow(last, role):
        return role in {"": "su", "s": "u", "u": "a", "a": "u"}[last]

    def add(found, key, value):
        if key not in found or value < found[key]:
            found[key] = value

    def insertions(found):
        for _ in range(4):
            for last, (cost, audit) in list(found.items()):
                for role in "ua":
                    if may_follow(last, role):
                        add(found, role, (cost + 5, audit + "I"))
        return found

    best = insertions({"": (0, "")})
    for code in codes:
        role, fault, found = ROLES[code // 4], code % 4, {}
        for last, (cost, audit) in best.items():
            add(found, last, (cost + 2, audit + "D"))
            if fault in (FINE, CUT):
                more = 5 if fault == CUT else 0
                if may_follow(last, role):
                    add(found, role, (cost + more, audit + "K"))
                for new in "ua":
                    if may_follow(last, new):
                        add(found, new, (cost + more + 1, audit + "R"))
        best = insertions(found)
    return min(v for k, v in best.items() if k in ("", "a"))


def test_repair_is_the_cheapest_with_the_smallest_audit():
    rng = np.random.default_rng(3)
    short = [np.array(c, np.uint8) for n in range(3) for c in product(range(16), repeat=n)]
    long = [rng.integers(0, 16, rng.integers(3, 40)).astype(np.uint8) for _ in range(1500)]
    regular = [rng.choice([4, 8, 5, 9, 0], rng.integers(3, 40)).astype(np.uint8) for _ in range(1500)]
    for codes in short + long + regular:
        cost, letters, _, end = conversations.tables().repair(codes)
        assert (cost, "".join(letters) + end) == cheapest(codes.tolist())


def chats():
    """Turns made up for this test, with faults of every kind, repeated rows and one very long conversation."""
    rng = random.Random(5)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "One. Two. ", "Sure.\n", "é.", "cut\u00a0"]
    rows = []
    for conv in [*range(150), None]:
        for turn in range(rng.randint(0, 9)):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ["user", "assistant"][turn % 2]
            role = rng.choice(["system", "tool", None, ""]) if rng.random() < 0.1 else role
            row = (conv, turn if rng.random() < 0.9 else None, role, rng.choice(texts[:5]) if rng.random() < 0.4 else f"{rng.random()}.")
            rows += [row] * rng.choice([1, 1, 1, 2, 3])
        rows += [(conv, 50, "user", t) for t in texts if rng.random() < 0.05]
    rows += [(1000, i, ["user", "assistant"][i % 2], f"Line {i % 900}." if i % 7 else "half") for i in range(3000)]
    rows += [(1001, 1 << 62, "user", "Far."), (1001, -(1 << 62), "assistant", "Away.")]
    return rows


def expected(rows):
    """Reports and repaired lines by reading each conversation in order."""
    out = {}
    for conv in {r[0] for r in rows}:
        turns = [(t, r or "", x or "") for c, t, r, x in rows if c == conv]
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2][:32], hashlib.md5(r[2].encode()).digest()))
        seen, codes = set(), []
        for _, role, text in turns:
            bare = text.strip(conversations.SPACE)
            fault = BLANK if not bare else AGAIN if (role, text) in seen else FINE if bare[-1] in ".!?" else CUT
            seen.add((role, text))
            codes.append({"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role[:1], OTHER) * 4 + fault)
        cost, audit = cheapest(codes)
        lines, left = [], iter(turns)
        for letter in audit:
            follows = "assistant" if lines and lines[-1].startswith("user:") else "user"
            _, role, text = (None, follows, "") if letter == "I" else next(left)
            if letter != "D":
                lines.append(f"{follows if letter == 'R' else role}:{text}")
        numbers = [t for t, _, _ in turns if t is not None]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        initials = [r[:1] for _, r, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        counts = [sum(c % 4 == f for c in codes) for f in (BLANK, AGAIN, CUT)]
        out[conv] = (min(gaps, (1 << 63) - 1), *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    return out


@pytest.mark.parametrize("partitions", [1, 7])
def test_equals_reading_in_order(spark, partitions):
    rows = chats()
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, place string")
    reports, repaired = conversations.repair(turns.repartition(partitions))
    hashes = {r.conv_id: r.sha256 for r in conversations.fingerprints(repaired).collect()}
    found = {r.conv_id: (*r[1:], hashes.get(r.conv_id)) for r in reports.collect()}
    assert found == expected(rows)


def test_no_turns(spark):
    reports, repaired = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert reports.count() == 0 and repaired.count() == 0 and conversations.fingerprints(repaired).count() == 0
