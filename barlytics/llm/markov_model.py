"""Language-model scores from a hidden Markov model over whole texts.

Every token is drawn by a latent state, and each state passes on to the next by fixed odds.  A state
favours some classes of words over others; within a class, words keep their corpus frequencies.
Words are put into classes by a hash, and the number of classes grows with the square root of the
vocabulary, so what a task needs to know about the states stays small.  Word frequencies grow with
the corpus instead: they are added up by a shuffle on the word and go back only to the chunks of
documents that use it, so no task holds the whole vocabulary.

Training is Baum-Welch: every task runs the forward and backward recursions over its documents, and
the expected counts are added up over all of them.  Texts are scored by the forward recursion, which
is rescaled at every token; the logarithms of the scales add up to the exact likelihood.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlytics.config import ship_by_value, stored

# Text of this many bytes makes a chunk; a longer text is a chunk of its own.
CHUNK_BYTES = 32_000_000
# Tokens whose state probabilities a task holds at once; a longer text is held alone.
HELD_TOKENS = 100_000
# Word classes for each square root of the vocabulary, and their largest number.
CLASS_RATE = 16
MOST_CLASSES = 2**20
# Share of a state's words that is drawn by corpus frequency, whatever the state.
SHARED = 0.1
# Odds of staying in a state that training starts from.
STAY = 0.9
END = b""


def layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Arrange texts side by side, longest first, so that a step handles the next token of each.

    Returns the place of every arranged token in the concatenated texts, the text it belongs to,
    and the number of texts that each step reaches.
    """
    order = np.argsort(-lengths, kind="stable")
    size = lengths[order]
    active = np.searchsorted(-size, -np.arange(size[0]))
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    rank = np.repeat(np.arange(len(size)), size)
    place = (np.cumsum(active) - active)[step] + rank
    source, owner = np.empty_like(place), np.empty_like(place)
    source[place] = np.repeat((np.cumsum(lengths) - lengths)[order], size) + step
    owner[place] = order[rank]
    return source, owner, active


def forward(chance: np.ndarray, active: np.ndarray, first: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities given the text so far, and the scale of every token."""
    state, scale = np.empty_like(chance), np.empty(len(chance))
    at, before = 0, None
    for n in active:
        now = chance[at : at + n] * (first if before is None else before[:n] @ move)
        total = now.sum(axis=1)
        now /= total[:, None]
        state[at : at + n], scale[at : at + n] = now, total
        at, before = at + n, now
    return state, scale


def expected(chance: np.ndarray, active: np.ndarray, first: np.ndarray, move: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State probabilities given the whole text, and expected moves (last row: first states)."""
    state, scale = forward(chance, active, first, move)
    ahead = chance / scale[:, None]
    at, after = len(chance), None
    whole = np.empty_like(state)
    for n in active[::-1]:
        at -= n
        rest = np.ones((n, len(first)))
        if after is not None:
            rest[: len(after)] = after @ move.T
        whole[at : at + n] = state[at : at + n] * rest
        ahead[at : at + n] *= rest
        after = ahead[at : at + n]
    later = np.arange(active[0], len(chance))
    moves = state[later - np.repeat(active[:-1], active[1:])].T @ ahead[later] * move
    return whole, np.vstack([moves, whole[: active[0]].sum(axis=0)])


def preference(counts: np.ndarray, tokens: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How many times likelier each state draws the words of a class than the corpus does.

    ``counts`` has the expected tokens by class and state, ``tokens`` and ``words`` those of the
    corpus by class.  Corpus frequencies are (count + 1) / (tokens + words + 1), which leaves room
    for one unseen word; times the preference, and 1 for the unseen word, they add up to 1.
    """
    total = tokens.sum() + words.sum() + 1
    with np.errstate(divide="ignore", invalid="ignore"):
        own = (1 - 1 / total) * counts / counts.sum(axis=0) / ((tokens + words) / total)[:, None]
    return np.where(np.isfinite(own), SHARED + (1 - SHARED) * own, 1.0)


def _portions(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Texts of similar length, at most ``HELD_TOKENS`` tokens together unless it is a single one."""
    order = np.argsort(-lengths, kind="stable")
    cuts, held = [], 0
    for k, n in enumerate(lengths[order]):
        if held and held + n > HELD_TOKENS:
            cuts.append(k)
            held = 0
        held += n
    return iter(np.split(order, cuts))


def _cut(tokens: np.ndarray, lengths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    ends = np.cumsum(lengths)
    return np.concatenate([tokens[ends[i] - lengths[i] : ends[i]] for i in chosen])


TEXTS = pa.schema(
    [
        ("doc_id", pa.list_(pa.int64())),
        ("train", pa.list_(pa.bool_())),
        ("start", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int32())),
        ("tokens", pa.binary()),
        ("hashes", pa.binary()),
    ]
)
WORDS = pa.schema([("word", pa.binary()), ("local", pa.int32()), ("seen", pa.int64())])
CODED = "chunk long, word binary, local int, seen long, doc_id array<long>, train array<boolean>, start array<long>, lengths array<int>, tokens binary, hashes binary"


class Chunk:
    """Documents coded by the words they use, in order of first use."""

    def __init__(self, number: int):
        self.number, self.held, self.words = number, 0, {}
        self.doc_id, self.train, self.start, self.codes = [], [], [], []

    def add(self, doc_id: int | None, train: bool, text: bytes) -> None:
        found = text.lower().split()
        # Training starts in a state picked by the most frequent word, which differs most between
        # languages and kinds of text.
        top = max(Counter(found).items(), key=lambda w: (w[1], w[0]))[0] if found else END
        found.append(END)
        words = self.words
        self.codes.append(np.array([words.setdefault(w, len(words)) for w in found], np.int32))
        self.doc_id.append(doc_id)
        self.train.append(train)
        self.start.append(zlib.crc32(top))
        self.held += len(text)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """One row for each word, then one for all texts.  The chunk is empty afterwards."""
        lengths = [len(c) for c in self.codes]
        tokens = np.concatenate(self.codes)
        self.codes.clear()
        hashes = np.fromiter(map(zlib.crc32, self.words), "<u4", len(self.words))
        words = pa.array(list(self.words), pa.binary())
        self.words.clear()
        seen = np.zeros(len(hashes), np.int64)
        learnt = np.repeat(np.array(self.train), lengths)
        for at in range(0, len(tokens), HELD_TOKENS):
            part = slice(at, at + HELD_TOKENS)
            seen += np.bincount(tokens[part][learnt[part]], minlength=len(seen))
        yield from self._rows({"word": words, "local": np.arange(len(seen), dtype=np.int32), "seen": seen})
        del words, seen, learnt
        texts = {"doc_id": self.doc_id, "train": self.train, "start": self.start, "lengths": lengths}
        packed = {"tokens": [pack_codes(tokens)], "hashes": [hashes.tobytes()]}
        yield from self._rows({name: [values] for name, values in texts.items()} | packed)

    def _rows(self, known: dict) -> Iterator[pa.RecordBatch]:
        """Record batches with the given columns and NULL in all others."""
        n = len(next(iter(known.values())))
        columns = {"chunk": pa.array(np.full(n, self.number), pa.int64())}
        for f in (*WORDS, *TEXTS):
            columns[f.name] = pa.array(known[f.name], f.type) if f.name in known else pa.nulls(n, f.type)
        yield from pa.table(columns).to_batches(50_000)


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk = None
    for batch in batches:
        *columns, texts = batch.columns
        # Texts are taken out one by one, so a batch of long ones is not held twice.
        for row, doc_id, train, text in zip(*(c.to_pylist() for c in columns), texts):
            chunk = chunk or Chunk(row)
            chunk.add(doc_id, train, text.as_py() or b"")
            if chunk.held >= CHUNK_BYTES:
                yield from chunk.batches()
                chunk = None
        del columns, texts, batch
    if chunk is not None:
        yield from chunk.batches()
    pa.default_memory_pool().release_unused()


def pack_codes(codes: np.ndarray) -> bytes:
    """Word codes in few bytes: all lowest bytes first, then the next ones, which are mostly alike."""
    return pa.compress(codes.astype("<u4").view("u1").reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unpack_codes(packed: bytes, size: int) -> np.ndarray:
    planes = pa.decompress(packed, decompressed_size=4 * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(4, -1).T).view("<i4").ravel()


def _unpack(row: dict, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A chunk's tokens, the lengths of its texts and the classes of its words."""
    lengths = np.array(row["lengths"])
    return unpack_codes(row["tokens"], lengths.sum()), lengths, np.frombuffer(row["hashes"], "<u4") & (classes - 1)


def _count(model: dict, states: int, classes: int):
    """Expected tokens by class and state over a task's training texts; the moves have negative classes.

    Without a preference yet, every text is wholly in the state that its start picks.
    """
    schema = pa.schema([("class", pa.int32()), *[(f"s{k}", pa.float32()) for k in range(states)]])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, moves = np.zeros((classes, states)), np.zeros((states + 1, states))
        for batch in batches:
            for row in batch.to_pylist():
                tokens, lengths, kinds = _unpack(row, classes)
                learn = np.flatnonzero(row["train"])
                for portion in _portions(lengths[learn]) if len(learn) else ():
                    chosen = learn[portion]
                    drawn = kinds[_cut(tokens, lengths, chosen)]
                    if "preference" in model:
                        source, _, active = layout(lengths[chosen])
                        drawn = drawn[source]
                        whole, moved = expected(model["preference"][drawn], active, model["first"], model["move"])
                        moves += moved
                    else:
                        whole = np.repeat(np.eye(states)[np.array(row["start"])[chosen] % states], lengths[chosen], axis=0)
                    for k in range(states):
                        counts[:, k] += np.bincount(drawn, weights=whole[:, k], minlength=classes)
        used = np.flatnonzero(counts.any(axis=1))
        rows = np.vstack([counts[used], moves]).astype(np.float32)
        names = np.append(used, -1 - np.arange(states + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(names), *[pa.array(rows[:, k], pa.float32()) for k in range(states)]], schema=schema)

    return apply


def _score(model: dict, total: int, classes: int):
    def apply(texts: pa.Table, words: pa.Table) -> pa.Table:
        row = texts.select(TEXTS.names).to_pylist()[0]
        tokens, lengths, kinds = _unpack(row, classes)
        seen = np.zeros(len(kinds), np.int64)
        seen[words["local"].to_numpy()] = words["seen"].to_numpy()
        base = np.log10((seen + 1) / total)
        n_known, base_score, gain = (np.zeros(len(lengths)) for _ in range(3))
        for chosen in _portions(lengths):
            source, own, active = layout(lengths[chosen])
            drawn = _cut(tokens, lengths, chosen)[source]
            known = seen[drawn] > 0
            n_known[chosen] = np.bincount(own, weights=known)
            base_score[chosen] = np.bincount(own, weights=base[drawn])
            chance = np.where(known[:, None], model["preference"][kinds[drawn]], 1.0)
            gain[chosen] = np.bincount(own, weights=np.log10(forward(chance, active, model["first"], model["move"])[1]))
        return pa.table(
            {
                "doc_id": pa.array(row["doc_id"], pa.int64()),
                "train": row["train"],
                "n_tokens": lengths.astype(np.int64),
                "n_known": n_known.astype(np.int64),
                "base_score": base_score,
                "score": base_score + gain,
            }
        )

    return apply


def _table(rows: DataFrame, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of (class, values...) as an array by class, and those with negative classes in their order."""
    found = rows.toPandas().sort_values("class", ascending=False)
    names, values = found["class"].to_numpy(), found.drop(columns="class").to_numpy(np.float64)
    out = np.zeros((classes, values.shape[1]))
    out[names[names >= 0]] = values[names >= 0]
    return out, values[names < 0]


def score_texts(docs: DataFrame, states: int = 8, rounds: int = 2, id_col: str = "doc_id", text_col: str = "text", train_col: str = "train") -> DataFrame:
    """Train on the documents where ``train_col`` is true and score all of them.

    Returns ``doc_id, train, n_tokens, n_known, train_tokens, base_score, score``, one row per
    document.  Tokens are the words between white space, A-Z lower-cased, and one end of text.
    ``n_known`` counts tokens that training saw, ``train_tokens`` all tokens it saw.  ``score`` is
    the log10 probability of the text under the hidden Markov model, ``base_score`` under word
    frequencies alone; in both, words that training did not see count as one more word.  ``states``
    is the number of latent states and ``rounds`` how often Baum-Welch goes over the corpus.  A NULL
    text is empty and has the end only; a NULL in ``train_col`` is false.  Other columns are ignored.
    """
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(train_col), F.lit(False)).alias("train"),
        F.col(text_col).cast("binary").alias("text"),
    )
    coded = stored(rows.mapInArrow(_code, CODED), "coded-texts")
    texts = coded.where("tokens is not null").select("chunk", *TEXTS.names)
    words = coded.where("word is not null").select("chunk", *WORDS.names)

    known = words.where("seen > 0")
    vocabulary = known.agg(F.approx_count_distinct("word")).first()[0]
    classes = min(MOST_CLASSES, 1 << int(CLASS_RATE * vocabulary**0.5).bit_length())
    by_word = known.groupBy("word").agg(F.sum("seen").alias("seen"))
    kind = F.crc32("word").bitwiseAND(F.lit(classes - 1)).cast("int").alias("class")
    corpus, _ = _table(by_word.groupBy(kind).agg(F.sum("seen"), F.count("*")), classes)

    model = {"first": np.full(states, 1 / states), "move": np.full((states, states), (1 - STAY) / states) + STAY * np.eye(states)}
    columns = [f"s{k}" for k in range(states)]
    for done in range(rounds + 1):
        parts = texts.mapInArrow(_count(model, states, classes), "class int, " + ", ".join(f"{c} float" for c in columns))
        counts, moves = _table(parts.groupBy("class").agg(*[F.sum(c) for c in columns]), classes)
        model["preference"] = preference(counts, corpus[:, 0], corpus[:, 1])
        if done and len(moves):
            moves = (moves + 1) / (moves + 1).sum(axis=1, keepdims=True)
            model |= {"first": moves[-1], "move": moves[:-1]}

    # A word has one row per chunk, so even the most frequent one is a small group.
    everywhere = words.select("chunk", "local", F.sum("seen").over(Window.partitionBy("word")).alias("seen")).where("seen > 0")
    tokens = int(corpus[:, 0].sum())
    scored = texts.groupBy("chunk").cogroup(everywhere.groupBy("chunk")).applyInArrow(
        _score(model, tokens + int(corpus[:, 1].sum()) + 1, classes),
        "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.select("doc_id", "train", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


ship_by_value(__name__)
