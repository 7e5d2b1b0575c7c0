"""Byte-level BPE encoding and decoding with padded numpy matrices.

A text is split by a pattern and every match is encoded on its own. Matches that
a worker has not seen yet are put in matrices of similar length. In each round
every row merges its leftmost pair of the lowest rank; the row then loses one
column, so the matrix stays dense. Rows without a pair to merge leave the matrix.
Pair ranks come from an open-addressing hash table held in numpy arrays.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tickerlens.llm.common import slices, texts_of

#: The split pattern published with the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_PAIR = np.int32(2**31 - 1)
LONG_PIECE = 256
CACHED_PIECES = 300_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PairRanks:
    """Rank of the token that two neighbouring tokens form, or NO_PAIR."""

    def __init__(self, ranks: dict[bytes, int]):
        left, right, merged = [], [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut]), ranks.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    merged.append(rank)
        keys = self._key(np.array(left, np.int64), np.array(right, np.int64))
        bits = max(4, int(2 * len(keys) + 1).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, -1, np.int64)
        self.ranks = np.full(1 << bits, NO_PAIR, np.int32)
        at, todo, merged = self._slot(keys), np.arange(len(keys)), np.array(merged, np.int32)
        while len(todo):
            free = todo[self.keys[at[todo]] == -1]
            self.keys[at[free]] = keys[free]  # of several keys for one slot the last stays
            placed = todo[self.keys[at[todo]] == keys[todo]]
            self.ranks[at[placed]] = merged[placed]
            todo = todo[self.keys[at[todo]] != keys[todo]]
            at[todo] = (at[todo] + 1) & self.mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right.astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * MULTIPLIER) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Padding (-1) on either side has no pair."""
        out = np.full(left.shape, NO_PAIR, np.int32)
        real = np.flatnonzero((left >= 0) & (right >= 0))
        keys = self._key(left.ravel()[real], right.ravel()[real])
        at = self._slot(keys)
        while len(real):
            found = self.keys[at]
            hit = found == keys
            out.ravel()[real[hit]] = self.ranks[at[hit]]
            on = ~hit & (found != -1)
            real, keys, at = real[on], keys[on], (at[on] + 1) & self.mask
        return out


class ByteBPE:
    """Encoder and decoder for one rank file; ids are kept as little-endian unsigned 32-bit bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.pairs = PairRanks(ranks)
        self.split = regex.compile(pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")).findall
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.cache: dict[str, bytes] = {}

    @classmethod
    def from_lines(cls, lines: Iterable[bytes], pattern: str = PATTERN) -> ByteBPE:
        pairs = (line.split() for line in lines if line.strip())
        return cls({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.split(t) for t in texts]
        if len(self.cache) > CACHED_PIECES:
            self.cache.clear()
        new = list(set().union(*split).difference(self.cache))
        self.cache.update(zip(new, self._encode_pieces([p.encode() for p in new])))
        return [b"".join(map(self.cache.__getitem__, pieces)) for pieces in split]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            whole = self.ranks.get(piece)
            if whole is not None:
                out[i] = whole.to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[i] = self._merge_long(piece)
            else:
                buckets.setdefault((len(piece) + 3) // 4, []).append(i)
        for rows in buckets.values():
            for start in range(0, len(rows), 20_000):
                part = rows[start : start + 20_000]
                for i, ids in zip(part, self._merge_matrix([pieces[i] for i in part])):
                    out[i] = ids
        return out

    def _merge_matrix(self, pieces: list[bytes]) -> list[bytes]:
        lengths = np.array([len(p) for p in pieces])
        width = int(lengths.max())
        ids = self.byte_ids[np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8)].reshape(-1, width)
        ids[np.arange(width) >= lengths[:, None]] = -1
        ranks = self.pairs(ids[:, :-1], ids[:, 1:])
        which, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(which):
            best = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(which), np.int64)
            rank = ranks[np.arange(len(which)), best] if ranks.shape[1] else np.full(len(which), NO_PAIR)
            done = rank == NO_PAIR
            for i, row, n in zip(which[done], ids[done], (ids[done] >= 0).sum(1)):
                out[i] = row[:n].astype("<u4").tobytes()
            which, ids, ranks, best, rank = which[~done], ids[~done], ranks[~done], best[~done], rank[~done]
            if not len(which):
                break
            rows, width = np.arange(len(which)), ids.shape[1]
            ids[rows, best] = rank
            stays = np.arange(width) != best[:, None] + 1
            ids = ids[stays].reshape(-1, width - 1)
            ranks = ranks[np.arange(width - 1) != best[:, None]].reshape(-1, width - 2)
            for left in (best - 1, best):
                near = np.flatnonzero((left >= 0) & (left < width - 2))
                ranks[near, left[near]] = self.pairs(ids[near, left[near]], ids[near, left[near] + 1])
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, with a heap: a matrix row would take a round per merge."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        first = self.pairs(ids[:-1], ids[1:]).tolist()
        ids = ids.tolist()
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first) if rank != NO_PAIR]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(ids):
                    x, y = ids[left], ids[after[left]]
                    joined = self.ranks.get(self.tokens[x] + self.tokens[y])
                    if joined is not None:
                        heapq.heappush(heap, (joined, left, x, y))
        return np.array([x for x in ids if x >= 0], "<u4").tobytes()


@functools.lru_cache(maxsize=2)
def _shipped(name: str, pattern: str) -> ByteBPE:
    with open(SparkFiles.get(name), "rb") as lines:
        return ByteBPE.from_lines(lines, pattern)


ENCODED = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("ids", T.BinaryType())])


def ship(df: DataFrame, path: str) -> str:
    """Send a vocabulary file to every executor and return its name there."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def encode_texts(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids), ids as little-endian unsigned 32-bit integers.

    A null text is the empty text and has no ids. Every row gives one row, repeated
    rows and null doc_ids included. Other columns of ``docs`` are not read.
    """
    name = ship(docs, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shipped(name, pattern)
        for batch in slices(batches):
            ids = pa.array(bpe.encode(texts_of(batch)), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(encode, ENCODED)


def decode_ids(encoded: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Adds ``decoded``, the bytes that the ids stand for, to the rows of ``encode_texts``."""
    name = ship(encoded, ranks_path)
    schema = T.StructType([*ENCODED.fields, T.StructField("decoded", T.BinaryType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _shipped(name, pattern)
        for batch in slices(batches):
            decoded = [bpe.decode(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], schema.names)

    return encoded.select(*ENCODED.names).mapInArrow(decode, schema)


def hex_digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
