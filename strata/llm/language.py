"""Language identification: averaged hashed subword embeddings under a linear softmax."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import id_and_text, slices

UNDETERMINED = "und"
BUCKETS = 1 << 16
#: ASCII characters other than letters count as white space, A-Z as a-z.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
_CHUNK = 1 << 20
#: A text's score counts so many subwords that speak for no language, so that short texts are less certain.
SILENT = 16
#: Runs of four bytes are remembered by so many bits of their hash, far more than there are buckets.
SEEN_BITS = 24


def _hashes(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """32-bit hashes of all runs of three and of four bytes of the text, a piece of it at a time."""
    data = np.frombuffer(b" " + text.encode().translate(_PLAIN) + b"  ", np.uint8)
    for start in range(0, len(data) - 3, _CHUNK):
        x = data[start:start + _CHUNK + 3].astype(np.uint32)
        three = x[:-3] | x[1:-2] << np.uint32(8) | x[2:-1] << np.uint32(16)
        four = (three | x[3:] << np.uint32(24)) * np.uint32(0x85EBCA6B)
        yield three * np.uint32(0x9E3779B1), (four ^ four >> np.uint32(15)) * np.uint32(0xC2B2AE35)


def subwords(text: str) -> Iterator[np.ndarray]:
    """Bucket numbers of all runs of three and four bytes of the text, a piece of it at a time."""
    for pair in _hashes(text):
        for found in pair:
            yield (found >> np.uint32(16)).astype(np.intp)


def _places(four: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte and the bit that stand for each run of four bytes."""
    place = four >> np.uint32(32 - SEEN_BITS)
    return (place >> np.uint32(3)).astype(np.intp), np.uint8(1) << (place & np.uint32(7)).astype(np.uint8)


@dataclass
class LanguageModel:
    """``logits``: each bucket's embedding times the softmax weights. A text's score is the mean
    over its subwords and some silent ones. ``scale`` calibrates the probabilities; ``least`` is the smallest
    probability that is accepted. ``seen`` has a bit for each run of four bytes that the model learned from;
    a text with more than a share ``most_new`` of others is in no language that it knows."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    scale: float = 1.0
    least: float = 0.0
    seen: np.ndarray | None = None
    most_new: float = 1.0

    def raw(self, text: str) -> tuple[np.ndarray, float]:
        """The languages' scores, and the share of the text's runs of four bytes that are new."""
        total, count, new = np.zeros(len(self.languages)), 0, 0
        for pair in _hashes(text):
            for found in pair:
                total += self.logits.take((found >> np.uint32(16)).astype(np.intp), axis=0).sum(0)
                count += len(found)
            if self.seen is not None:
                byte, bit = _places(pair[1])
                new += len(byte) - int(np.count_nonzero(self.seen[byte] & bit))
        return total / (count + SILENT) + self.bias, new / (count / 2 + SILENT)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, probability, whether it is accepted)."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        raw, new = self.raw(text)
        p = _softmax(self.scale * raw)
        best = int(p.argmax())
        return self.languages[best], float(min(1.0, p[best])), bool(p[best] >= self.least and new <= self.most_new)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train(texts: list[str], langs: list[str], dimensions: int = 16, epochs: int = 8, rate: float = 0.5,
          lost: float = 0.01, seed: int = 7) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent, then calibrate.

    Every fifth text is kept from the fit. On those the scale is chosen that makes the true
    languages likeliest. Those predicted right set what is accepted: a probability that all but a
    share ``lost`` of them reach, and twice the share of new runs of bytes that all but ``lost`` of
    them stay below, one in 50 at least. Wrong labels thus hardly move either. If none is predicted
    right, no text is accepted. Under 50 texts are too few to calibrate on, and all texts with
    letters are accepted. No texts give a model that knows no language.
    """
    names = sorted(set(langs))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(texts))
    held = [i for i in order[::5]] if len(texts) >= 50 else []
    fit = [i for i in order if i not in set(held)]
    shown, seen = [], np.zeros(1 << SEEN_BITS - 3, np.uint8)
    for i in fit:
        count = np.bincount(np.concatenate([*subwords(texts[i])]), minlength=BUCKETS)
        index = np.flatnonzero(count)
        shown.append((index, (count[index] / count.sum()).astype(np.float32), names.index(langs[i])))
        for _, four in _hashes(texts[i]):
            np.bitwise_or.at(seen, *_places(four))
    table = rng.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights = np.zeros((dimensions, len(names)), np.float32)
    bias = np.zeros(len(names), np.float32)
    steps, done = max(1, epochs * len(shown)), 0
    for _ in range(epochs):
        for k in rng.permutation(len(shown)):
            index, share, truth = shown[k]
            step = rate * (1 - done / steps)
            mean = share @ table[index]
            error = _softmax(mean @ weights + bias)
            error[truth] -= 1
            back = weights @ error
            weights -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            # A text's gradient is spread thinly over its subwords, so the table takes longer steps.
            table[index] -= (20 * step * share)[:, None] * back
            done += 1
    model = LanguageModel(names, (table @ weights).astype(np.float32), bias.astype(np.float64), seen=seen)
    if held:
        found = [model.raw(texts[i]) for i in held]
        raw, new = np.array([f[0] for f in found]), np.array([f[1] for f in found])
        truth = np.array([names.index(langs[i]) for i in held])
        scales = np.geomspace(0.25, 64, 33)
        model.scale = float(min(scales, key=lambda s: -np.log(
            _softmax(s * raw)[np.arange(len(held)), truth] + 1e-9).mean()))
        p = _softmax(model.scale * raw)
        right = p.argmax(1) == truth
        if right.any():
            model.least = float(np.quantile(p.max(1)[right], lost, method="lower"))
            model.most_new = max(0.02, 2 * float(np.quantile(new[right], 1 - lost, method="higher")))
        else:
            model.least = float("inf")
    return model


def learn(labelled: DataFrame, per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", **options) -> LanguageModel:
    """Train on about ``per_language`` rows of each language, chosen by a hash of the id.

    Rows without text or language are left out. That sample is all that reaches the driver."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text IS NOT NULL AND lang IS NOT NULL")
    counts = dict(rows.groupBy("lang").count().collect())
    if not counts:
        return train([], [], **options)
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))]),
                         F.col("lang"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    sample = sorted(tuple(r) for r in rows.where(draw < share).collect())
    return train([r[1] for r in sample], [r[2] for r in sample], **options)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every document, from its whole text alone.

    A text that is null or has no letter gives ``und``, score 0, and is not accepted. A text whose
    calibrated probability is below the model's threshold, or that is too unlike all texts the model
    learned from, keeps its best language and is not accepted either. Repeated rows give repeated results, no rows none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [shared.value.predict(x.as_py()) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")
