"""Removal of repeated passages by suffix sorting.

Every byte inside a 400-byte string that also starts elsewhere in the corpus is removed.
Each 400-byte window is anchored at its 64-byte gram with the smallest hash, so equal
windows share their anchor wherever they stand.  Neighbouring windows with one anchor form
a run, which is the unit that moves between tasks: runs whose text occurs twice are covered
whole, and only runs that share an anchor but differ around it are looked at byte by byte.

For those, the suffixes that follow the anchor and the reversed texts before it are sorted
deep and shallow: multikey quicksort orders them to a shallow depth, then blind tries order
the groups that still agree.  Two windows are equal where the common prefixes of both orders
are long enough.  An anchor with very many different runs is not gathered in one task; its
windows are counted by digest instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.config import ship_by_value, stored

LENGTH = 400
GRAM = 64
SHALLOW = 16
PIECE = 4
BATCH_RUNS = 4_000
WIDE_RUNS = 50_000

_base = 0x9E3779B97F4A7C15
_inverse = pow(_base, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


class Anchors:
    """Finds the runs of a text; keeps the powers that rolling hashes need."""

    def __init__(self, length: int, gram: int):
        self.length, self.gram = length, gram
        self.up, self.down = _powers(_base, 1 << 16), _powers(_inverse, 1 << 16)

    def runs(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, first window, last window and gram hash of each run."""
        n = len(text)
        if n < self.length:
            none = np.zeros(0, np.int64)
            return none, none, none, none
        if n >= len(self.up):
            self.up, self.down = _powers(_base, 2 * n), _powers(_inverse, 2 * n)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)) * self.up[:n], out=sums[1:])
        value = (sums[self.gram :] - sums[: -self.gram]) * self.down[: n - self.gram + 1]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
        least, at = value, np.arange(len(value), dtype=np.int32)
        width, windows = self.length - self.gram + 1, n - self.length + 1

        def lower(shift: int, count: int) -> None:
            nonlocal least, at
            left, right = least[:count], least[shift : shift + count]
            first = left <= right
            at = np.where(first, at[:count], at[shift : shift + count])
            least = np.minimum(left, right)

        span = 1
        while 2 * span <= width:
            lower(span, len(least) - span)
            span *= 2
        if span < width:
            lower(width - span, windows)
        begin = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        end = np.append(begin[1:], windows) - 1
        anchor = at[begin].astype(np.int64)
        return anchor, begin, end, value[anchor].view(np.int64)


def _common(a: bytes, b: bytes, at: int) -> int:
    """Length of the common prefix, known to be at least ``at``."""
    step = 16
    while a[at : at + step] == b[at : at + step]:
        if at + step >= min(len(a), len(b)):
            return min(len(a), len(b))
        at += step
        step *= 2
    while step > 1:
        step //= 2
        if a[at : at + step] == b[at : at + step]:
            at += step
    return min(at, len(a), len(b))


def _blind_trie(texts: list[bytes], members: list[int], depth: int) -> list[int]:
    """``members``, whose texts agree on ``depth`` bytes, in sorted order.

    Inner nodes hold only the depth where texts part.  An insertion goes down without
    comparing, compares once with the leaf it meets, and splits the path where they differ.
    """

    def byte(i: int, at: int) -> int:
        return texts[i][at] if at < len(texts[i]) else -1

    root: tuple[int, dict | list] = (depth, {byte(members[0], depth): (0, [members[0]])})
    for i in members[1:]:
        path, node = [], root
        while isinstance(node[1], dict):
            path.append(node)
            node = node[1].get(byte(i, node[0])) or next(iter(node[1].values()))
        leaf = node[1][0]
        same = _common(texts[i], texts[leaf], depth)
        if same == len(texts[i]) == len(texts[leaf]):
            node[1].append(i)
            continue
        parent = [n for n in path if n[0] <= same][-1]
        if parent[0] == same:
            parent[1][byte(i, same)] = (0, [i])
        else:
            slot = byte(i, parent[0])
            parent[1][slot] = (same, {byte(leaf, same): parent[1][slot], byte(i, same): (0, [i])})
    order, todo = [], [root]
    while todo:
        _, below = todo.pop()
        if isinstance(below, dict):
            todo += [below[b] for b in sorted(below, reverse=True)]
        else:
            order += below
    return order


def suffix_order(texts: list[bytes]) -> tuple[list[int], list[int]]:
    """Sorted order of ``texts`` and each one's common prefix with its predecessor (-1 for the first).

    Multikey quicksort takes four bytes at a time down to ``SHALLOW``; blind tries do the rest.
    """
    order: list[int] = []
    todo = [(list(range(len(texts))), 0)]
    while todo:
        members, depth = todo.pop()
        if len(members) == 1:
            order += members
        elif depth >= SHALLOW:
            order += _blind_trie(texts, members, depth)
        else:
            pivot = texts[members[len(members) // 2]][depth : depth + PIECE]
            less, equal, more = [], [], []
            for i in members:
                piece = texts[i][depth : depth + PIECE]
                (equal if piece == pivot else less if piece < pivot else more).append(i)
            todo += [part for part in ((more, depth), (equal, depth + PIECE), (less, depth)) if part[0]]
    return order, [-1] + [_common(texts[a], texts[b], 0) for a, b in zip(order, order[1:])]


def repeated_windows(groups: list[list[tuple[bytes, int, int]]], length: int, gram: int) -> list[list[np.ndarray]]:
    """For each run of each group, which of its windows occur in another run of the group.

    A run is its text, the offset of its anchor and its number of windows; the runs of a
    group are distinct and share the anchor's gram.  A window that starts ``j`` bytes before
    the anchor equals another when the texts agree on ``j`` bytes before and on the rest after.
    """
    runs = [run for group in groups for run in group]
    m = len(runs)
    classes = []
    for side in (lambda r: r[0][r[1] + gram :], lambda r: r[0][: r[1]][::-1]):
        order, common = np.zeros(m, np.int64), np.zeros(m, np.int64)
        at = 0
        for group in groups:
            own, lcp = suffix_order([side(r) for r in group])
            order[at : at + len(own)], common[at : at + len(own)] = np.array(own) + at, lcp
            at += len(own)
        place = np.empty(m, np.int64)
        place[order] = np.arange(m)
        classes.append((common, place))
    (after, after_place), (before, before_place) = classes
    furthest = np.array([r[1] for r in runs])
    nearest = furthest - np.array([r[2] for r in runs]) + 1
    found = np.zeros((m, length - gram + 1), dtype=bool)
    for j in range(max(0, int(nearest.min())), int(furthest.max()) + 1):
        live = np.flatnonzero((nearest <= j) & (j <= furthest))
        if len(live) > 1:
            right = np.cumsum(after < length - gram - j)[after_place[live]]
            left = np.cumsum(before < j)[before_place[live]]
            pair = right * (m + 1) + left
            order = np.argsort(pair)
            equal = np.diff(pair[order]) == 0
            found[live[order[1:][equal]], j] = found[live[order[:-1][equal]], j] = True
    flags = iter(found[i, nearest[i] : furthest[i] + 1][::-1] for i in range(m))
    return [[next(flags) for _ in group] for group in groups]


def removed_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Union of half-open byte ranges."""
    spans: list[tuple[int, int]] = []
    for a, b in sorted(zip(starts.tolist(), ends.tolist())):
        if spans and a <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(b, spans[-1][1]))
        else:
            spans.append((a, b))
    return spans


def _flag_ranges(first: int, flags: np.ndarray, length: int) -> list[int]:
    """Byte ranges of the flagged windows, as start, end, start, end and so on."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [int(first + e + (k % 2) * (length - 1)) for k, e in enumerate(edges)]


def _find_runs(length: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length, gram)
        for batch in batches:
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                anchor, first, last, value = anchors.runs(text or b"")
                if len(anchor):
                    whole = [
                        xxhash.xxh3_64_intdigest(text[a : b + length], p - a) - 2**63
                        for p, a, b in zip(anchor.tolist(), first.tolist(), last.tolist())
                    ]
                    n = len(anchor)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([doc_id] * n, pa.int64()),
                            pa.array([key] * n, pa.int64()),
                            pa.array(first.astype(np.int32)),
                            pa.array((last - first + 1).astype(np.int32)),
                            pa.array((anchor - first).astype(np.int32)),
                            pa.array(value),
                            pa.array(whole, pa.int64()),
                        ],
                        ["doc_id", "key", "first", "windows", "anchor", "gram", "whole"],
                    )

    return find


def _cut_runs(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The texts of the listed runs; of runs under a wide anchor, the digests of their windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                for r in runs:
                    body = text[r["first"] : r["first"] + r["windows"] + length - 1]
                    windows = None
                    if r["wide"]:
                        windows = [xxhash.xxh3_128_digest(body[k : k + length]) for k in range(r["windows"])]
                    rows.append((r["gram"], r["whole"], r["anchor"], r["windows"], None if r["wide"] else body, windows))
            if rows:
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.list_(pa.binary())]
                names = ["gram", "whole", "anchor", "windows", "body", "digests"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return cut


def _compare_runs(length: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Repeated ranges inside each run, relative to its first byte.  Rows arrive sorted by gram."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups: list[tuple[int, dict[int, tuple[bytes, int, int]]]] = []
        key, held = None, 0

        def finish() -> Iterator[pa.RecordBatch]:
            full = [(g, k) for g, k in groups if len(k) > 1]
            rows = []
            for (value, runs), flags in zip(full, repeated_windows([list(k.values()) for _, k in full], length, gram) if full else []):
                rows += [(value, whole, _flag_ranges(0, f, length)) for whole, f in zip(runs, flags) if f.any()]
            if rows:
                types = [pa.int64(), pa.int64(), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["gram", "whole", "ranges"])

        for batch in batches:
            for value, whole, anchor, windows, body in zip(*(c.to_pylist() for c in batch.columns)):
                if value != key:
                    if held >= BATCH_RUNS:
                        yield from finish()
                        groups, held = [], 0
                    key = value
                    groups.append((value, {}))
                groups[-1][1][whole] = (body, anchor, windows)
                held += 1
        yield from finish()

    return compare


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
            text, flat = text or b"", [x for part in ranges or () for x in part]
            spans = removed_spans(np.array(flat[::2], np.int64), np.array(flat[1::2], np.int64))
            kept, at = hashlib.sha256(), 0
            for a, b in spans:
                kept.update(text[at:a])
                at = b
            kept.update(text[at:])
            rows.append((doc_id, len(text), sum(b - a for a, b in spans), len(spans), kept.hexdigest(), [x for s in spans for x in s]))
        if rows:
            types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int32())]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def remove_repeats(
    docs: DataFrame,
    length: int = LENGTH,
    gram: int = GRAM,
    wide_runs: int = WIDE_RUNS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed``.

    ``removed`` lists the removed byte ranges of the UTF-8 text as start, end, start, end and
    so on.  Repeats are judged on the input, within a text and across texts, and never cross
    texts.  NULL texts count as empty; ids may be NULL or repeat.  Other columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.xxhash64(F.col(text_col)).alias("key"),
        F.col(text_col).cast("binary").alias("body"),
    )
    runs = stored(
        rows.mapInArrow(
            _find_runs(length, gram),
            "doc_id long, key long, first int, windows int, anchor int, gram long, whole long",
        ),
        "repeat-runs",
    )
    place = F.struct("doc_id", "key", "first", "windows", "anchor")
    distinct = stored(runs.groupBy("gram", "whole").agg(F.count("*").alias("copies"), F.min(place).alias("at")), "repeat-run-texts")
    shared = distinct.groupBy("gram").agg(F.count("*").alias("texts")).where("texts > 1")
    listed = distinct.join(shared, "gram").select(
        F.col("at.doc_id").alias("doc_id"),
        F.col("at.key").alias("key"),
        F.struct("gram", "whole", "at.first", "at.windows", "at.anchor", (F.col("texts") > wide_runs).alias("wide")).alias("run"),
    )
    wanted = listed.groupBy("doc_id", "key").agg(F.collect_list("run").alias("runs"))
    same_text = rows["doc_id"].eqNullSafe(wanted["doc_id"]) & (rows["key"] == wanted["key"])
    texts = stored(
        rows.join(wanted, same_text)
        .select("body", "runs")
        .mapInArrow(_cut_runs(length), "gram long, whole long, anchor int, windows int, body binary, digests array<binary>"),
        "repeat-contexts",
    )
    narrow = (
        texts.where("body is not null")
        .select("gram", "whole", "anchor", "windows", "body")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(_compare_runs(length, gram), "gram long, whole long, ranges array<int>")
    )
    windows = texts.where("digests is not null").select("gram", "whole", F.posexplode("digests").alias("at", "digest")).distinct()
    often = windows.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1")
    wide = windows.join(often, "digest").groupBy("gram", "whole").agg(
        F.flatten(F.collect_list(F.array(F.col("at"), F.col("at") + length))).alias("ranges")
    )
    whole = distinct.where("copies > 1").select(
        "gram", "whole", F.array(F.lit(0), F.col("at.windows") + length - 1).alias("ranges")
    )
    found = whole.unionByName(narrow).unionByName(wide)
    removed = (
        runs.join(found, ["gram", "whole"])
        .select("doc_id", "key", F.transform("ranges", lambda r: r + F.col("first")).alias("ranges"))
        .groupBy("doc_id", "key")
        .agg(F.collect_set("ranges").alias("ranges"))
    )
    same_row = rows["doc_id"].eqNullSafe(removed["doc_id"]) & (rows["key"] == removed["key"])
    return (
        rows.join(removed, same_row, "left")
        .select(rows["doc_id"], "body", "ranges")
        .mapInArrow(
            _remove,
            "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed array<int>",
        )
    )


ship_by_value(__name__)
