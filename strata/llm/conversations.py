"""Repairing the structure of conversations at the least cost, with block tables of a Four-Russians kind.

A repaired conversation is empty, or an optional system turn and then user and assistant in turns.
Turns may be kept, given another role, deleted or inserted, each at a price. The cheapest repair is a
shortest path through four states (nothing yet, and the role that came last). What the rest of a
conversation costs from each state, less the smallest of the four, is one of a few *vectors*, and a
turn leads from one vector to another. For every vector and every block of ``BLOCK`` turns that
step is worked out once; conversations are then read from their end, a block for each lookup.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import groupby, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import checkpointed

BLOCK = 4
#: Prices: another role, a deletion, an insertion, and leaving a truncated turn in.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: White space: ASCII characters alone.
SPACE = " \t\n\x0b\f\r"
#: A turn's code is four times its role's number plus its fault.
SYSTEM, USER, ASSISTANT, OTHER = range(4)
FINE, CUT, AGAIN, BLANK = range(4)
_START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
#: The role that may follow in each state, and the state after it.
_NEXT = {_START: _AFTER_USER, _AFTER_SYSTEM: _AFTER_USER, _AFTER_USER: _AFTER_ASSISTANT, _AFTER_ASSISTANT: _AFTER_USER}
_ROLE = {_AFTER_USER: "user", _AFTER_ASSISTANT: "assistant"}
_KEPT = {(_START, SYSTEM): _AFTER_SYSTEM} | {(s, USER if t == _AFTER_USER else ASSISTANT): t for s, t in _NEXT.items()}
#: Turns that must go are alike, whatever their role: eight symbols for the others, one for them.
SYMBOLS = 9
_SYMBOL = np.array([8 if fault in (AGAIN, BLANK) else 2 * role + fault for role in range(4) for fault in range(4)])
#: What the end costs from each state: missing turns are inserted.
_END = (0, 2 * INSERT, INSERT, 0)


def _moves(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """(letter, price, next state) of what may be done with a turn; letters come in ASCII order."""
    out = [("D", DELETE, state)]
    if symbol < 8:
        role, more = symbol // 2, TRUNCATED * (symbol % 2)
        if (state, role) in _KEPT:
            out.append(("K", more, _KEPT[state, role]))
        out.append(("R", REROLE + more, _NEXT[state]))
    return out


def _before(symbol: int, after: tuple[int, ...]) -> list[int]:
    """What a turn and the rest cost from each state, from what the rest costs."""
    costs = [min(price + after[to] for _, price, to in _moves(symbol, s)) for s in range(4)]
    for _ in range(3):
        costs = [min(c, INSERT + costs[_NEXT[s]]) for s, c in enumerate(costs)]
    return costs


class Tables:
    """``step`` and ``added``: for a vector and a block of turns the vector before the block, and what
    the smallest cost grew by. ``one_step`` is the same for a single turn, and ``edits`` the letters
    and the next state for each vector behind a turn, the turn's symbol, and the state before it."""

    def __init__(self):
        self.vectors, known, one, gain = [_END], {_END: 0}, [], []
        for vector in self.vectors:
            found = [_before(symbol, vector) for symbol in range(SYMBOLS)]
            gain.append([min(c) for c in found])
            for c in found:
                least = tuple(x - min(c) for x in c)
                if least not in known:
                    known[least] = len(self.vectors)
                    self.vectors.append(least)
            one.append([known[tuple(x - min(c) for x in c)] for c in found])
        self.one_step, self.one_added = one, gain
        single, more = np.array(one), np.array(gain)
        step, added = np.arange(len(one))[:, None], np.zeros((len(one), 1), np.int64)
        for _ in range(BLOCK):
            # One more turn before the block: its symbol is the highest digit of the block's number.
            added = (added[:, None, :] + more[step].transpose(0, 2, 1)).reshape(len(one), -1)
            step = single[step].transpose(0, 2, 1).reshape(len(one), -1)
        self.step, self.added = step.tolist(), added.tolist()
        self.edits = {(v, symbol, s): self._edit(symbol, s, vector) for (v, vector), symbol, s in product(
            enumerate(self.vectors), range(SYMBOLS), range(4))}

    @staticmethod
    def _edit(symbol: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
        costs, letters = _before(symbol, after), ""
        while True:
            choices = [(letter, to) for letter, price, to in _moves(symbol, state) if price + after[to] == costs[state]]
            if INSERT + costs[_NEXT[state]] == costs[state]:
                choices.append(("I", _NEXT[state]))
            letter, state = min(choices)
            letters += letter
            if letter != "I":
                return letters, state

    def repair(self, codes: np.ndarray) -> tuple[int, list[str], list[int], str]:
        """(cost, letters for each turn, state after each turn, letters at the end) of the cheapest repair.

        Of equally cheap ones it is that with the smallest string of letters. The costs of what follows
        are looked up from the end, block by block. Then each block is expanded, backward from its own
        end, to choose its letters from the front."""
        symbols = _SYMBOL[codes]
        rest = len(symbols) % BLOCK
        powers = SYMBOLS ** np.arange(BLOCK - 1, -1, -1)
        blocks = (symbols[:len(symbols) - rest].reshape(-1, BLOCK) @ powers).tolist()
        symbols, vector, cost = symbols.tolist(), 0, 0
        behind = [0] * (len(blocks) + 1)
        for symbol in reversed(symbols[len(symbols) - rest:]):
            cost += self.one_added[vector][symbol]
            vector = self.one_step[vector][symbol]
        for number in range(len(blocks) - 1, -1, -1):
            behind[number] = vector
            cost += self.added[vector][blocks[number]]
            vector = self.step[vector][blocks[number]]
        cost += self.vectors[vector][_START]
        state, letters, states = _START, [], []
        for number, begin in enumerate(range(0, len(symbols), BLOCK)):
            part, vector, after = symbols[begin:begin + BLOCK], behind[number], []
            for symbol in reversed(part):
                after.append(vector)
                vector = self.one_step[vector][symbol]
            for symbol, vector in zip(part, reversed(after)):
                edit, state = self.edits[vector, symbol, state]
                letters.append(edit)
                states.append(state)
        return cost, letters, states, "I" * (_END[state] // INSERT)


tables = cache(Tables)


def _marked(turns: DataFrame) -> DataFrame:
    """Each different turn once, in order: ``place``, its number of copies, its role's number and faults."""
    text = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    role = F.coalesce(F.left("role", F.lit(1)), F.lit(""))
    counted = turns.groupBy("conv_id", "turn", "role", _name().alias("name")).agg(
        F.count(F.lit(1)).alias("copies"), F.any_value(F.left("text", F.lit(32))).alias("lead"), F.any_value(text == "").alias("blank"),
        F.any_value(~F.right(text, F.lit(1)).isin(".", "!", "?")).alias("cut"))
    # The first of a text's turns is found among counted turns only, and joined: Spark can split what is said very often.
    early = F.struct(F.col("turn").isNotNull(), F.col("turn"))
    first = counted.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("name").alias("t")).agg(F.min(early).alias("early"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("role").eqNullSafe(F.col("r")) & (F.col("name") == F.col("t"))
    number = F.when(role == "s", SYSTEM).when(role == "u", USER).when(role == "a", ASSISTANT).otherwise(OTHER)
    order = [F.asc_nulls_first(c) for c in ("conv_id", "turn", "role", "lead", "name")]
    sorted_ = counted.join(first, same).select(
        "conv_id", "turn", "role", "lead", "name", "copies", (4 * number).alias("role_code"), F.when(F.col("blank"), BLANK).when(
            F.col("early") < early, AGAIN).when(F.col("cut"), CUT).otherwise(FINE).alias("fault")).repartitionByRange(
        *order).sortWithinPartitions(*order)
    return checkpointed(sorted_.drop("lead").withColumn("place", F.monotonically_increasing_id()))


def _name():
    """A short name of a turn's text."""
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def _runs(batch: pa.RecordBatch, key: str) -> Iterator[tuple[object, int, int]]:
    """(key, first row, row after the last) of neighbouring rows with one key."""
    column = batch[key]
    if batch.num_rows:
        differs = pc.fill_null(pc.not_equal(column[1:], column[:-1]), True).to_numpy(zero_copy_only=False)
        both_null = column.is_null().to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(differs & ~(both_null[1:] & both_null[:-1])) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:]):
            yield column[start].as_py(), start, end


def _segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A conversation's neighbouring turns as one row: their codes, places and range of turn numbers."""
    names = ["conv_id", "place", "codes", "copies", "turns", "first_turn", "last_turn"]
    for batch in batches:
        copies = batch["copies"].to_numpy()
        code = (batch["role_code"].to_numpy() + batch["fault"].to_numpy()).astype(np.uint8)
        place, turn = batch["place"].to_numpy(), batch["turn"]
        known = turn.is_valid().to_numpy(zero_copy_only=False)
        turn = turn.fill_null(0).to_numpy()
        rows = []
        for conv, a, b in _runs(batch, "conv_id"):
            times = copies[a:b]
            codes = np.repeat(code[a:b], times)
            if len(codes) > b - a:
                # Every further copy of a turn was seen before, unless it is blank like the first.
                later = codes % 4 != BLANK
                later[np.cumsum(times) - times] = False
                codes[later] = codes[later] // 4 * 4 + AGAIN
            numbers = turn[a:b][known[a:b]]
            rows.append((conv, int(place[a]), codes.tobytes(), times.astype("<i8").tobytes() if len(codes) > b - a else b"",
                         1 + int(np.count_nonzero(np.diff(numbers))) if len(numbers) else 0,
                         int(numbers[0]) if len(numbers) else None, int(numbers[-1]) if len(numbers) else None))
        if rows:
            kinds = [batch["conv_id"].type, pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def _judged(conv: object, segments: list[dict]) -> Iterator[tuple]:
    """A conversation's report, then a row for each turn of the repaired one."""
    codes = np.frombuffer(b"".join(s["codes"] for s in segments), np.uint8)
    cost, letters, states, end = tables().repair(codes)
    faults, roles = np.bincount(codes % 4, minlength=4), codes // 4
    pair = roles[:-1].astype(int) * 4 + roles[1:]
    legal = np.isin(pair, [SYSTEM * 4 + USER, USER * 4 + ASSISTANT, ASSISTANT * 4 + USER])
    numbered = [s for s in segments if s["turns"]]
    gaps = 0
    if numbered:
        distinct = sum(s["turns"] for s in numbered) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(numbered, numbered[1:]))
        gaps = min(numbered[-1]["last_turn"] - numbered[0]["first_turn"] + 1 - distinct, (1 << 63) - 1)
    yield (conv, None, None, None, None, gaps, int(faults[BLANK]), int(faults[AGAIN]), int(faults[CUT]), int((~legal).sum()), cost,
           "".join(letters) + end)
    nothing = [None] * 7
    at, state, place = 0, _START, 0
    for segment in segments:
        size = len(segment["codes"])
        copies = np.frombuffer(segment["copies"], "<i8") if segment["copies"] else np.ones(size, np.int64)
        for place, edit, after in zip(np.repeat(segment["place"] + np.arange(len(copies)), copies).tolist(),
                                      letters[at:at + size], states[at:at + size]):
            for step in range(len(edit) - 1):
                state = _NEXT[state]
                yield (conv, place, step, False, _ROLE[state], *nothing)
            if edit[-1] != "D":
                yield (conv, place, len(edit) - 1, True, _ROLE[after] if edit[-1] == "R" else None, *nothing)
            state = after
        at += size
    for step in range(len(end)):
        state = _NEXT[state]
        yield (conv, place, (1 << 20) + step, False, _ROLE[state], *nothing)


def _traced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair conversations whose segments come one after the other."""
    names = ["conv_id", "place", "step", "own", "role", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    kinds = [pa.null(), pa.int64(), pa.int32(), pa.bool_(), pa.string(), *[pa.int64()] * 6, pa.string()]

    def segments() -> Iterator[dict]:
        for batch in batches:
            kinds[0] = batch["conv_id"].type
            yield from batch.to_pylist()

    rows = (row for conv, found in groupby(segments(), lambda s: s["conv_id"]) for row in _judged(conv, list(found)))
    while part := list(islice(rows, 8192)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), kinds)], names)


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(reports, repaired turns) of ``turns``, which holds ``conv_id, turn, role, text``.

    A conversation's turns count by ``turn``, nulls first, then by role and how the text begins. A turn's first fault counts: its
    text is blank, its role and text were seen before, or its last visible character ends no sentence.
    Blank and repeated turns must go. Reports have a row per conversation: ``gaps`` in the turn
    numbers, how many turns are ``blank``, ``duplicate`` or ``truncated``, how many neighbours have roles
    that may not follow each other (``illegal``), and the ``cost`` and ``audit`` of the cheapest
    repair. The audit has a letter for each edit in order: keep, rerole, delete, insert; of equally cheap
    repairs the one with the smallest audit is taken. Repaired turns are ``conv_id, place, step, role, text``
    in the order of ``place, step``.

    A null role or text counts as empty, a null ``conv_id`` as one more conversation; other columns
    play no part. No turns give no rows. Turns are sorted over all tasks, so a very long
    conversation is spread; only a byte for each of its turns meets in one task, like its audit.
    """
    conv = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), "text")
    marked = _marked(turns)
    segments = marked.select("conv_id", "turn", "copies", "role_code", "fault", "place").mapInArrow(
        _segments, f"{conv}, place long, codes binary, copies binary, turns long, first_turn long, last_turn long")
    judged = checkpointed(segments.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(
        _traced, f"{conv}, place long, step int, own boolean, role string, gaps long, blank long, duplicate long, truncated long, "
                 "illegal long, cost long, audit string"))
    reports = judged.where("place IS NULL").drop("place", "step", "own", "role")
    edits = judged.where("place IS NOT NULL").select("conv_id", "place", "step", "own", "role")
    kept = edits.where("own").select("place", "step", F.col("role").alias("new_role")).join(marked, "place").select(
        "place", "step", "new_role", *[F.col(c).alias(f"own_{c}") for c in ("conv_id", "turn", "role", "name")])
    texts = turns.withColumn("name", _name()).groupBy("conv_id", "turn", "role", "name").agg(F.any_value("text").alias("text"))
    same = (F.col("conv_id").eqNullSafe(F.col("own_conv_id")) & F.col("turn").eqNullSafe(F.col("own_turn"))
            & (F.col("role") == F.col("own_role")) & (F.col("name") == F.col("own_name")))
    repaired = texts.join(kept, same).select("conv_id", "place", "step", F.coalesce("new_role", "role").alias("role"), "text")
    return reports, repaired.union(edits.where("NOT own").select("conv_id", "place", "step", "role", F.lit("")))


def fingerprints(repaired: DataFrame) -> DataFrame:
    """``conv_id, sha256``: the hash of each conversation's ``role:text`` lines, joined by line breaks.

    A conversation's lines pass through one task in order, as a hash needs them; none is kept there."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, digest, current = [], None, None
        for batch in batches:
            kind = batch["conv_id"].type
            for conv, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or conv != current:
                    if digest:
                        found.append((current, digest.hexdigest()))
                    digest, current = hashlib.sha256(), conv
                    digest.update(line)
                else:
                    digest.update(b"\n" + line)
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], kind), pa.array([f[1] for f in found], pa.string())],
                                             ["conv_id", "sha256"])
            found = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    lines = repaired.select("conv_id", "place", "step", F.concat("role", F.lit(":"), "text").cast("binary").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select("conv_id", "line").mapInArrow(
        run, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
