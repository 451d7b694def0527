"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

The text is split by the tokenizer's pattern; each piece is merged pair by pair,
lowest rank first and leftmost first within a rank.  Pairs wait in one bucket per
rank.  Two levels of bitmaps mark the filled buckets, so the next rank is two
find-first-set steps away, however long the piece.  Merged neighbours leave stale
entries, which are skipped when they come up.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.config import ship_by_value

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BIT = [1 << k for k in range(256)]
CACHED_PIECES = 400_000
PORTION_CHARS = 8_000_000
LONGEST_CACHED = 64
NONE = 2**31
NO_TOKEN = 2**30


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and ranks of a tiktoken file."""
    lines = (line.split() for line in rank_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def decode_ids(packed: bytes, tokens: dict[int, bytes]) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, memoryview(packed).cast("I")))


class PieceCodes(dict):
    """Maps a piece of split text to its ids, packed as little-endian 32-bit integers."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self.ranks = read_ranks(rank_file)
        self.bytes = [self.ranks.get(bytes([b]), -1) for b in range(256)]
        self.joined = {
            self.ranks[token[:k]] << 32 | self.ranks[token[k:]]: rank
            for token, rank in self.ranks.items()
            for k in range(1, len(token))
            if token[:k] in self.ranks and token[k:] in self.ranks
        }
        pairs = sorted(self.joined.items())
        self.pair_keys = np.array([k for k, _ in pairs] + [2**63 - 1], dtype=np.int64)
        self.pair_ranks = np.array([r for _, r in pairs] + [NONE], dtype=np.int64)

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        raw = piece.encode("utf-8", "replace")
        rank = self.ranks.get(raw)
        packed = array("I", self.merge(raw) if rank is None else [rank]).tobytes()
        if len(piece) <= LONGEST_CACHED:
            self[piece] = packed
        return packed

    def learn(self, pieces: set[str]) -> None:
        """Remember the ids of many pieces at once."""
        todo = []
        for piece in pieces:
            if len(piece) > LONGEST_CACHED or piece in self:
                continue
            raw = piece.encode("utf-8", "replace")
            rank = self.ranks.get(raw)
            if rank is None:
                todo.append((piece, raw))
            else:
                self[piece] = rank.to_bytes(4, "little")
        if todo:
            self.update(zip([piece for piece, _ in todo], self.merge_many([raw for _, raw in todo])))

    def _find_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NONE)

    def merge_many(self, raws: list[bytes]) -> list[bytes]:
        """Packed ids of many pieces: one queue over all of them, whole buckets at a time.

        Pieces do not touch, so taking a rank's bucket at once gives each piece the
        merges it would get alone, unless a merge opens a pair of lower rank, which has to
        go before the rest of the bucket.  Such pieces are merged again one by one.
        """
        sizes = np.array([len(r) for r in raws])
        ids = np.append(np.array(self.bytes, dtype=np.int64)[np.frombuffer(b"".join(raws), np.uint8)], NO_TOKEN)
        n = len(ids) - 1
        ends = np.cumsum(sizes)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1], before[ends - sizes] = n, n
        waiting = np.append(self._find_pairs(ids[:-1], ids[after[:-1]]), NONE)
        alive = np.ones(n, dtype=bool)
        again = np.zeros(len(raws), dtype=bool)
        owner = np.repeat(np.arange(len(raws)), sizes)
        buckets: dict[int, list[np.ndarray]] = {}
        blocks: dict[int, int] = {}
        summary = 0

        def push(ranks: np.ndarray, starts: np.ndarray) -> int:
            marked = 0
            real = ranks != NONE
            ranks, starts = ranks[real], starts[real]
            order = np.argsort(ranks, kind="stable")
            ranks, starts = ranks[order], starts[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1 if len(ranks) else ranks
            edges = [0, *cuts.tolist(), len(ranks)]
            for a, b in zip(edges, edges[1:]):
                if a < b:
                    rank = int(ranks[a])
                    buckets.setdefault(rank, []).append(starts[a:b])
                    blocks[rank >> 8] = blocks.get(rank >> 8, 0) | BIT[rank & 255]
                    marked |= 1 << (rank >> 8)
            return marked

        summary |= push(waiting[:n], np.arange(n))
        while summary:
            block = (summary & -summary).bit_length() - 1
            bits = blocks[block]
            rank = block << 8 | (bits & -bits).bit_length() - 1
            blocks[block] = bits = bits & (bits - 1)
            if not bits:
                summary &= summary - 1
            parts = buckets.pop(rank)
            at = parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))
            at = at[waiting[at] == rank]
            if not len(at):
                continue
            gone = after[at]
            if len(at) > 1 and (gone[:-1] == at[1:]).any():
                fresh = np.append(True, gone[:-1] != at[1:])
                place = np.arange(len(at))
                place -= np.maximum.accumulate(np.where(fresh, place, 0))
                at, gone = at[place % 2 == 0], gone[place % 2 == 0]
            right, left = after[gone], before[at]
            twins = waiting[right] == rank
            if twins.any():
                early = self._find_pairs(np.full(int(twins.sum()), rank), ids[right[twins]]) < rank
                again[owner[at[twins][early]]] = True
            after[at], ids[at] = right, rank
            before[right] = at
            alive[gone] = False
            waiting[gone] = NONE
            left = before[at]
            ahead, behind = self._find_pairs(ids[at], ids[right]), self._find_pairs(ids[left], ids[at])
            waiting[at], waiting[left] = ahead, behind
            waiting[n] = NONE
            again[owner[at[(ahead < rank) | (behind < rank)]]] = True
            summary |= push(np.concatenate([ahead, behind]), np.concatenate([at, left]))
        packed = ids[:n][alive].astype("<u4").tobytes()
        stops = (4 * np.cumsum(np.bincount(owner[alive], minlength=len(raws)))).tolist()
        out = [packed[a:b] for a, b in zip([0, *stops], stops)]
        for k in np.flatnonzero(again).tolist():
            out[k] = array("I", self.merge(raws[k])).tobytes()
        return out

    def merge(self, raw: bytes) -> list[int]:
        """Ids of one piece of text.

        ``waiting[i]`` is the rank of the pair that starts at ``i``; ``buckets`` holds
        the starts for each rank, ``blocks`` a bitmap of filled buckets for each 256
        ranks, and ``summary`` a bitmap of filled blocks.
        """
        find = self.joined.get
        ids = [self.bytes[b] for b in raw]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [find(a << 32 | b) for a, b in zip(ids, ids[1:])]
        waiting.append(None)
        buckets: dict[int, list[int]] = {}
        blocks: dict[int, int] = {}
        summary = 0
        for i, rank in enumerate(waiting):
            if rank is not None:
                if rank in buckets:
                    buckets[rank].append(i)
                else:
                    buckets[rank] = [i]
                    block = rank >> 8
                    blocks[block] = blocks.get(block, 0) | BIT[rank & 255]
                    summary |= 1 << block
        while summary:
            block = (summary & -summary).bit_length() - 1
            bits = blocks[block]
            rank = block << 8 | (bits & -bits).bit_length() - 1
            bucket = buckets[rank]
            i = heappop(bucket)
            if not bucket:
                del buckets[rank]
                blocks[block] = bits = bits & (bits - 1)
                if not bits:
                    summary &= summary - 1
            if waiting[i] != rank:
                continue
            gone = after[i]
            right = after[i] = after[gone]
            ids[i] = rank
            waiting[gone] = None
            left = before[i]
            pairs = []
            if right < n:
                before[right] = i
                new = waiting[i] = find(rank << 32 | ids[right])
                if new is not None:
                    pairs.append((new, i))
            else:
                waiting[i] = None
            if left >= 0:
                new = waiting[left] = find(ids[left] << 32 | rank)
                if new is not None:
                    pairs.append((new, left))
            for new, start in pairs:
                if new in buckets:
                    heappush(buckets[new], start)
                else:
                    buckets[new] = [start]
                    block = new >> 8
                    blocks[block] = blocks.get(block, 0) | BIT[new & 255]
                    summary |= 1 << block
        merged, i = [], 0
        while i < n:
            merged.append(ids[i])
            i = after[i]
        return merged


class BytePairEncoder(dict):
    """Encodes whole texts; maps a word to the packed ids of the word after one space.

    The split pattern never joins a word with the space behind it, so a text whose
    spaces stand alone is encoded word by word from memory.  Other texts, and new
    words, go through the pattern.
    """

    crowded = re.compile(r" \s|[^\S ] ").search

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.codes = PieceCodes(rank_file)
        self.pieces = regex.compile(pattern).findall

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        packed = self.encode_split(" " + word)
        if len(word) <= LONGEST_CACHED:
            self[word] = packed
        return packed

    def encode_split(self, text: str) -> bytes:
        return b"".join(map(self.codes.__getitem__, self.pieces(text)))

    def learn(self, texts: list[str]) -> None:
        """Remember the words of many texts at once; forgets older words when there are too many."""
        words: set[str] = set()
        for text in texts:
            words.update(text.split(" "))
        words.difference_update(self.keys())
        if len(self) + len(words) > CACHED_PIECES:
            self.clear()
            self.codes.clear()
        new = {w: self.pieces(" " + w) for w in words if len(w) <= LONGEST_CACHED}
        self.codes.learn({p for pieces in new.values() for p in pieces})
        codes = self.codes.__getitem__
        self.update((w, b"".join(map(codes, pieces))) for w, pieces in new.items())

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit integers."""
        if self.crowded(text):
            return self.encode_split(text)
        first, *words = text.split(" ")
        return self.encode_split(first) + b"".join(map(self.__getitem__, words))


def portions(texts: list[str], chars: int = PORTION_CHARS) -> Iterator[list[str]]:
    """Successive texts in lists of about ``chars`` characters, which bounds the memory of one queue."""
    part, held = [], 0
    for text in texts:
        part.append(text)
        held += len(text)
        if held >= chars:
            yield part
            part, held = [], 0
    if part:
        yield part


def encode_documents(docs: DataFrame, rank_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, ids`` with the token ids packed as little-endian 32-bit integers.

    ``rank_path`` is a tiktoken rank file on the machine that plans the query; its
    50,000 or so entries are sent to the tasks once.  A NULL text counts as empty and
    gives no ids.  Special tokens are ordinary text.  Other columns are ignored.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(ranks.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = []
            for part in portions(texts):
                encoder.learn(part)
                ids += [encoder.encode(t) for t in part]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, rank_path: str) -> DataFrame:
    """``doc_id, ids, decoded`` with the bytes that the ids stand for."""
    with open(rank_path, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks.value).items()}
        for batch in batches:
            decoded = [decode_ids(ids or b"", tokens) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, decoded binary")


ship_by_value(__name__)
