"""Convolutional text classifier for toxicity, trained and applied on Spark with numpy inside tasks.

A word's vector is the sum of two hashed embeddings, one for the word and one for its
first letters.  Filters of several widths slide over the text, each filter keeps its
maximum, and a logistic layer turns the maxima into a score.  A threshold for each
language is calibrated on labelled rows held back from training.

Every labelled text counts.  In each round all tasks start from the same weights, learn from
their own rows, and the changes of a weight are averaged over the tasks that moved it.  The
weights have a fixed size, so only they, never the texts, pass through the driver.
"""

from __future__ import annotations

import copy
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.config import bounded_broadcast, ship_by_value, stored

WORD_BUCKETS = 2**17
PREFIX_BUCKETS = 2**14
PREFIX_BYTES = 4
VECTOR = 8
WIDTHS = (1, 2, 3)
FILTERS = 6
PRIOR_DOCS = 6.0
# Fewest labelled texts that are worth a task of their own.
TASK_TEXTS = 5_000
# One labelled text in this many is held back to calibrate the thresholds.
HELD_BACK = 5
# Logits are counted in steps of this size when thresholds are calibrated.
LOGIT_STEP = 1 / 256
# Weights travel in so many slices, which are averaged in parallel.
SLICES = 16
CACHED_WORDS = 500_000
DEFAULT_THRESHOLD = 0.7

_plain = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


class WordCodes(dict):
    """Maps a word to its two hash buckets, packed into one integer."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        prefix = zlib.crc32(b"^" + word[:PREFIX_BYTES]) % PREFIX_BUCKETS if len(word) > PREFIX_BYTES else 0
        code = self[word] = zlib.crc32(word) % WORD_BUCKETS * PREFIX_BUCKETS + prefix
        return code

    def of(self, text: str | None) -> np.ndarray:
        """Codes of all words of a text: letters and digits, lower case; at least one (0) for an empty text."""
        words = (text or "").encode("utf-8", "replace").translate(_plain).split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words)) if words else np.zeros(1, np.int64)


@dataclass
class ToxicityModel:
    """Weights of the classifier and the calibrated thresholds."""

    words: np.ndarray
    prefixes: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    offset: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def maxima(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest response and where it starts; short texts are padded with zero vectors."""
        x = self.words[codes // PREFIX_BUCKETS] + self.prefixes[codes % PREFIX_BUCKETS]
        x = np.concatenate([x, np.zeros((max(WIDTHS) - 1, VECTOR), np.float32)])
        n = len(codes)
        top, at = [], []
        for width, w in zip(WIDTHS, self.filters):
            y = x[:n] @ w[0]
            for k in range(1, width):
                y += x[k : k + n] @ w[k]
            where = y.argmax(0)
            top.append(y[where, np.arange(FILTERS)])
            at.append(where)
        return np.concatenate(top) + self.bias, np.concatenate(at)

    def logit(self, codes: np.ndarray) -> float:
        return float(np.maximum(self.maxima(codes)[0], 0) @ self.out + self.offset)

    def score(self, codes: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logit(codes), -30, 30))))


def _hits(codes: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Per class (0, 1) and bucket, words first, then prefixes: texts that hold it; in a last column, all texts."""
    hits = np.zeros((2, WORD_BUCKETS + PREFIX_BUCKETS + 1))
    for c, y in zip(codes, labels):
        hits[y, np.unique(c // PREFIX_BUCKETS)] += 1
        hits[y, WORD_BUCKETS + np.unique(c % PREFIX_BUCKETS)] += 1
        hits[y, -1] += 1
    return hits


def _log_odds(hits: np.ndarray, rate: float) -> np.ndarray:
    """Per bucket, how much more often toxic texts hold it; rare buckets shrink to 0."""
    rate = np.clip(rate, 0.01, 0.99)
    return np.log((hits[1] + PRIOR_DOCS * rate) / (hits[0] + PRIOR_DOCS * (1 - rate)) * (1 - rate) / rate).astype(np.float32)


def _start(hits: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """A model whose first embedding dimension holds the buckets' log-odds, the others small noise."""
    rate = hits[1, -1] / max(hits[:, -1].sum(), 1)

    def vectors(own: np.ndarray) -> np.ndarray:
        table = np.zeros((own.shape[1], VECTOR), np.float32)
        known = np.flatnonzero(own.any(0))
        if len(known):
            table[known] = rng.normal(0, 0.01, (len(known), VECTOR))
            table[:, 0] = _log_odds(own, rate)
        table[0] = 0
        return table

    filters = [rng.normal(0, 0.1, (w, VECTOR, FILTERS)).astype(np.float32) for w in WIDTHS]
    for w in filters:
        w[:, 0] = np.abs(w[:, 0]) + 0.5 / len(w)
    total = FILTERS * len(WIDTHS)
    return ToxicityModel(
        vectors(hits[:, :WORD_BUCKETS]),
        vectors(hits[:, WORD_BUCKETS:-1]),
        filters,
        np.full(total, -1.0, np.float32),
        np.full(total, 1.0 / total, np.float32),
        -1.0,
    )


def _steps_taken(model: ToxicityModel) -> list[np.ndarray]:
    """Squared gradients so far of the filters, the bias and the output; they shorten later steps."""
    return [np.full_like(a, 1e-2) for a in (*model.filters, model.bias, model.out)]


def _constant(model: ToxicityModel, toxic: float, texts: float) -> ToxicityModel:
    """Without two classes to tell apart, every text scores at the smoothed rate."""
    rate = (toxic + 0.5) / (texts + 1) if texts else 0.0
    model.out[:] = 0
    model.offset = float(np.log(max(rate, 1e-6) / (1 - min(rate, 1 - 1e-6))))
    return model


def _learn(model: ToxicityModel, seen: list[np.ndarray], codes: list[np.ndarray], y: np.ndarray, order: np.ndarray) -> None:
    """One pass over the texts in the given order; gradients reach only the words at the filters' maxima."""
    speed, filters = 0.05, model.filters
    for i in order:
        c = codes[i]
        top, at = model.maxima(c)
        on = np.maximum(top, 0)
        miss = float(y[i] - 1 / (1 + np.exp(-np.clip(on @ model.out + model.offset, -30, 30))))
        if abs(miss) < 0.02:
            continue
        back = miss * model.out * (top > 0)
        steps = [np.zeros_like(w) for w in filters]
        for f in np.flatnonzero(back):
            group, column = divmod(int(f), FILTERS)
            for k in range(WIDTHS[group]):
                j = at[f] + k
                if j < len(c):
                    word, prefix = divmod(int(c[j]), PREFIX_BUCKETS)
                    steps[group][k, :, column] = back[f] * (model.words[word] + model.prefixes[prefix])
                    push = speed * back[f] * filters[group][k, :, column]
                    model.words[word] += push
                    if prefix:
                        model.prefixes[prefix] += push
        for values, step, old in zip((*filters, model.bias, model.out), (*steps, back, miss * on), seen):
            old += step**2
            values += speed * step / np.sqrt(old)
        model.offset += speed * miss


def train(texts: list[str | None], labels: list[int], langs: list[str | None], rounds: int = 6, seed: int = 11) -> ToxicityModel:
    """Fit on four fifths of the rows in this process, calibrate the output and the thresholds on the rest.

    With one class only, the model scores every text at that class's smoothed rate.
    """
    rng = np.random.default_rng(seed)
    y = np.array(labels, dtype=np.int64)
    words = WordCodes()
    codes = [words.of(t) for t in texts]
    held = np.arange(len(y)) % HELD_BACK == HELD_BACK - 1
    fit = np.flatnonzero(~held)
    model = _start(_hits([codes[i] for i in fit], y[fit]), rng)
    if len(set(y[fit].tolist())) < 2:
        return _constant(model, y.sum(), len(y))
    seen = _steps_taken(model)
    for _ in range(rounds):
        _learn(model, seen, codes, y, rng.permutation(fit))
    rest = np.flatnonzero(held)
    _calibrate(model, np.array([model.logit(codes[i]) for i in rest]), y[rest], [langs[i] for i in rest], np.ones(len(rest)))
    return model


def _best_cut(scores: np.ndarray, y: np.ndarray, n: np.ndarray) -> float:
    """The middle of the gap between scores that gives the fewest errors; among equals, the widest gap.

    ``n`` says how many texts each score stands for.
    """
    values, at = np.unique(scores, return_inverse=True)
    order = np.concatenate([[values[0] - 2], values, [values[-1] + 2]])
    cuts, gaps = (order[1:] + order[:-1]) / 2, np.diff(order)
    toxic, clean = np.bincount(at, n * y), np.bincount(at, n * (1 - y))
    errors = np.concatenate([[0], np.cumsum(toxic)]) + clean.sum() - np.concatenate([[0], np.cumsum(clean)])
    return float(cuts[np.lexsort((-gaps, errors))[0]])


def _calibrate(model: ToxicityModel, logits: np.ndarray, y: np.ndarray, langs: list[str | None], n: np.ndarray) -> None:
    """Shift the logits so that the best overall cut scores ``DEFAULT_THRESHOLD``; then one cut per language.

    A language needs ten held-back rows of each class, else the overall cut holds.
    """
    if len(set(y.tolist())) < 2:
        return
    shift = float(np.log(DEFAULT_THRESHOLD / (1 - DEFAULT_THRESHOLD)) - _best_cut(logits, y, n))
    model.offset += shift
    names = np.array([name or "" for name in langs])
    for name in sorted(set(names.tolist())):
        own = names == name
        if min((n * y)[own].sum(), (n * (1 - y))[own].sum()) >= 10:
            model.thresholds[name] = float(1 / (1 + np.exp(-shift - _best_cut(logits[own], y[own], n[own]))))


# -- training on all labelled rows ------------------------------------------------------


def _coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts as the codes of their words, which have 31 bits."""
    words = WordCodes()
    for rows in batches:
        yield rows.assign(codes=[words.of(t).astype(np.int32).tobytes() for t in rows["text"]]).drop(columns="text")


def _codes(rows: pd.DataFrame) -> list[np.ndarray]:
    return [np.frombuffer(c, np.int32) for c in rows["codes"]]


def _sliced(values: np.ndarray, moved: np.ndarray) -> pd.DataFrame:
    slices = zip(np.array_split(values, SLICES), np.array_split(moved, SLICES))
    return pd.DataFrame([(k, v.astype(np.float64).tobytes(), m.astype(np.float64).tobytes()) for k, (v, m) in enumerate(slices)], columns=["slice", "total", "moved"])


def _add_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[int, list[np.ndarray]] = {}
    for rows in batches:
        for k, *both in rows.itertuples(index=False):
            both = [np.frombuffer(b, np.float64) for b in both]
            total[k] = [old + new for old, new in zip(total[k], both)] if k in total else both
    for k, (values, moved) in total.items():
        yield pd.DataFrame({"slice": [k], "total": [values.tobytes()], "moved": [moved.tobytes()]})


def _added(parts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all tasks of what each gives as :func:`_sliced`."""
    rows = sorted(parts.repartition(SLICES, "slice").mapInPandas(_add_slices, parts.schema).collect())
    return tuple(np.concatenate([np.frombuffer(r[c], np.float64) for r in rows] or [np.zeros(0)]) for c in (1, 2))


_SLICES = "slice int, total binary, moved binary"


def _count_hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hits = sum(_hits(_codes(rows), rows["toxic"].to_numpy()) for rows in batches)
    if not np.isscalar(hits):
        yield _sliced(hits.ravel(), np.zeros(0))


def _weights(model: ToxicityModel, seen: list[np.ndarray]) -> np.ndarray:
    arrays = model.words, model.prefixes, *model.filters, model.bias, model.out, *seen
    return np.concatenate([*[a.ravel() for a in arrays], [model.offset]])


def _set_weights(model: ToxicityModel, seen: list[np.ndarray], weights: np.ndarray) -> None:
    at = 0
    for a in (model.words, model.prefixes, *model.filters, model.bias, model.out, *seen):
        a[:] = weights[at : at + a.size].reshape(a.shape)
        at += a.size
    model.offset = float(weights[-1])


def _learn_apart(model: ToxicityModel, seen: list[np.ndarray], seed: int):
    """One round in one task: how its rows change the weights, and which they change."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rng, before, own = np.random.default_rng(seed), _weights(model, seen), copy.deepcopy((model, seen))
        for rows in batches:
            _learn(*own, _codes(rows), rows["toxic"].to_numpy(), rng.permutation(len(rows)))
        change = _weights(*own) - before
        if change.any():
            yield _sliced(change, change != 0)

    return learn


def _logit_steps(model: ToxicityModel):
    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows[["lang", "toxic"]].assign(step=[round(model.logit(c) / LOGIT_STEP) for c in _codes(rows)])

    return steps


def train_on_labels(docs: DataFrame, labels: DataFrame, rounds: int = 6, seed: int = 11) -> ToxicityModel:
    """Train on all labelled documents but those whose ``crc32(doc_id) % 3`` is 1, which stay unseen for measuring.

    Of rows that repeat an id, the one with the largest text counts.  One text in ``HELD_BACK``
    is kept from training and calibrates the thresholds.
    """
    usable = labels.where("doc_id is not null and toxic is not null and crc32(cast(doc_id as string)) % 3 != 1")
    chosen = bounded_broadcast(usable.select("doc_id", (F.col("toxic").cast("int") > 0).cast("int").alias("toxic")))
    tasks = -(-chosen.count() // TASK_TEXTS) or 1
    labelled = docs.select("doc_id", "text", "lang").join(chosen, "doc_id").repartition(tasks, "doc_id")
    rows = labelled.groupBy("doc_id").agg(F.max(F.struct("text", "lang", "toxic")).alias("r")).select("doc_id", "r.*")
    held = (F.pmod(F.xxhash64("doc_id"), F.lit(HELD_BACK)) == 0).alias("held")
    dealt = rows.select("doc_id", "text", "lang", "toxic", held).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    coded = stored(dealt.drop("doc_id").mapInPandas(_coded, "lang string, toxic int, held boolean, codes binary"), "labelled-texts")
    fit = coded.where("not held")
    hits = _added(fit.mapInPandas(_count_hits, _SLICES))[0]
    hits = hits.reshape(2, -1) if len(hits) else _hits([], np.zeros(0))
    model = _start(hits, np.random.default_rng(seed))
    if not hits[:, -1].all():
        toxic, texts = coded.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
        return _constant(model, toxic, texts)
    seen = _steps_taken(model)
    for k in range(rounds):
        change, moved = _added(fit.mapInPandas(_learn_apart(model, seen, seed + k), _SLICES))
        if len(change):
            _set_weights(model, seen, _weights(model, seen) + change / np.maximum(moved, 1))
    steps = coded.where("held").mapInPandas(_logit_steps(model), "lang string, toxic int, step long")
    counts = steps.groupBy("lang", "toxic", "step").count().toPandas()
    _calibrate(model, counts["step"].to_numpy() * LOGIT_STEP, counts["toxic"].to_numpy(), counts["lang"].tolist(), counts["count"].to_numpy())
    return model


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 of each text; NULL and empty texts score like a text without telling words."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = WordCodes()
        for texts in batches:
            yield pa.array([model.score(words.of(t)) for t in texts.to_pylist()], pa.float64())

    return score(text)


def threshold(lang: Column, model: ToxicityModel) -> Column:
    """The calibrated threshold of a language; ``DEFAULT_THRESHOLD`` for others and NULL."""
    cut = F.lit(DEFAULT_THRESHOLD)
    for name, value in model.thresholds.items():
        cut = F.when(lang == name, F.lit(value)).otherwise(cut)
    return cut


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id, held_out, score, predicted, flagged``.

    ``predicted`` is 1 from a score of 0.7; ``flagged`` uses the threshold of the row's
    language.  The score reads the text only.  Ids may be NULL or repeat.
    """
    model = train_on_labels(docs, labels)
    scored = docs.select("doc_id", "lang", toxicity_score(F.col("text"), model).alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(F.expr("crc32(cast(doc_id as string)) % 3 = 1"), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        (F.col("score") >= threshold(F.col("lang"), model)).alias("flagged"),
    )


ship_by_value(__name__)
