"""Packing token sequences into as few training sequences as possible by minimum bin slack.

A bin is filled with the longest length still open plus the combination of other
open lengths that leaves the least slack; bitset subset sums find it. All bins
that can hold the same combination are filled at once, so planning needs only the
number of pieces of each length: at most ``capacity`` numbers, whatever the input.
Spark numbers the pieces of each length and places them by the plan.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.llm.byte_bpe import ship
from tickerlens.llm.common import keep, slices, texts_of

SEQUENCE_TOKENS = 2048
CACHED_WORDS = 600_000
NUMBERING_GROUPS = 256


def fullest(open_lengths: list[int], counts: dict[int, int], room: int) -> list[int]:
    """The open lengths whose sum comes closest to ``room`` without passing it; longer ones are preferred.

    ``open_lengths`` is in descending order; each may be used ``counts`` times. Bit s
    of a set says that the sum s can be reached with the lengths seen so far.
    """
    sums, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in open_lengths:
        if length > room:
            continue
        left, chunk = min(counts[length], room // length), 1
        while left:
            chunk = min(chunk, left)
            reached = sums | (sums << (length * chunk)) & within
            if reached != sums:
                steps.append((sums, length, chunk))
                sums = reached
            left -= chunk
            chunk *= 2
        if sums >> room & 1:
            break
    total, chosen = sums.bit_length() - 1, []
    for before, length, chunk in reversed(steps):
        if not before >> total & 1:
            chosen += [length] * chunk
            total -= length * chunk
    return chosen


def plan_bins(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """(number of bins, lengths in each of them) for every combination, covering the whole histogram."""
    counts = {n: c for n, c in histogram.items() if c}
    open_lengths, plan = sorted(counts, reverse=True), []
    while open_lengths:
        longest = open_lengths[0]
        counts[longest] -= 1
        lengths = [longest, *fullest([n for n in open_lengths if counts[n]], counts, capacity - longest)]
        counts[longest] += 1
        uses = {n: lengths.count(n) for n in set(lengths)}
        bins = min(counts[n] // k for n, k in uses.items())
        for n, k in uses.items():
            counts[n] -= bins * k
        plan.append((bins, sorted(lengths, reverse=True)))
        open_lengths = [n for n in open_lengths if counts[n]]
    return plan


def slots(plan: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first rank, pieces per bin, first sequence, offset), sorted by length and rank.

    Pieces of one length that have ranks from ``first rank`` on fill the bins of one
    combination in order, ``pieces per bin`` to a bin.
    """
    rows, used, sequence = [], {}, 0
    for bins, lengths in plan:
        offset = 0
        for n in sorted(set(lengths), reverse=True):
            k = lengths.count(n)
            rows.append((n, used.get(n, 0), k, sequence, offset))
            used[n] = used.get(n, 0) + bins * k
            offset += n * k
        sequence += bins
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


class WordTokenizer:
    """Ids of whole texts from a tokenizer that drops white space, with a cache of words.

    Such a tokenizer never joins characters across white space, nor a letter with the
    full stop or comma after it, and it ignores case. So each word is encoded once and
    texts are put together from their words' ids.
    """

    STOPS = re.compile(rb"(?<=[a-z])(?=[.,](?:[ \t-\r]|$))")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cache: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [self._words(t.encode()) for t in texts]
        here = set().union(*words)
        if len(self.cache) > CACHED_WORDS:  # keeps what is in use now, the frequent words among it
            self.cache = {w: self.cache[w] for w in here.intersection(self.cache)}
        new = list(here.difference(self.cache))
        for at in range(0, len(new), 20_000):
            self._add([w.decode() for w in new[at : at + 20_000]])
        return [b"".join(map(self.cache.__getitem__, ws)) for ws in words]

    def _add(self, words: list[str], together: int = 100) -> None:
        """Encodes lines of many words, for a call costs more than a word, and cuts the ids at the words' first characters."""
        groups = [words[i : i + together] for i in range(0, len(words), together)]
        for group, line in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(line.ids, "<u4").tobytes()
            first = np.cumsum([0, *(len(w) + 1 for w in group)])
            cuts = (4 * np.searchsorted([a for a, _ in line.offsets], first)).tolist()
            self.cache.update((w.encode(), ids[a:b]) for w, a, b in zip(group, cuts, cuts[1:]))


    def _words(self, text: bytes) -> list[bytes]:
        # Special tokens are written as <|name|> and matched before case is dropped.
        return text.split() if b"<|" in text else self.STOPS.sub(b" ", text.lower()).split()


@functools.lru_cache(maxsize=2)
def _shipped(name: str) -> WordTokenizer:
    return WordTokenizer(SparkFiles.get(name))


PIECES = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
    ]
)
PIECES_WITH_IDS = T.StructType([*PIECES.fields, T.StructField("ids", T.BinaryType())])


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = 0, with_ids: bool = True
) -> DataFrame:
    """Every document's ids and ``end_id``, cut only where they pass ``capacity``.

    A null text is empty and gives one piece with ``end_id`` alone. ``ids`` holds the
    piece's ids as little-endian unsigned 32-bit integers.
    """
    name = ship(docs, tokenizer_path)
    end, width = int(end_id).to_bytes(4, "little"), 4 * capacity
    schema = PIECES_WITH_IDS if with_ids else PIECES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _shipped(name)
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(texts_of(batch))):
                ids += end
                for k, at in enumerate(range(0, len(ids), width)):
                    piece = ids[at : at + width]
                    rows.append((doc_id, k, at // 4, len(piece) // 4, zlib.crc32(piece), piece))
            columns = list(zip(*rows))[: len(schema)]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema.names)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(cut, schema)


def numbered(pieces: DataFrame) -> DataFrame:
    """Adds ``rank``: the pieces of each length numbered from 0 without gaps.

    A length that many pieces share is numbered in hashed groups side by side; the
    groups' sizes (a bounded table) give where each group's numbers begin.
    """
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(NUMBERING_GROUPS)).cast("int")
    grouped = pieces.withColumn("_group", group)
    sizes = grouped.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = grouped.withColumn("_row", F.row_number().over(within))
    return (
        ranked.join(sizes, ["length", "_group"])
        .withColumn("rank", F.col("_before") + F.col("_row") - 1)
        .select(*pieces.columns, "rank")
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Places every piece: its columns, ``sequence_id`` and ``offset`` in that sequence.

    ``pieces`` needs doc_id, piece, length (1 to ``capacity``) and ids_crc32, and must be
    a stored table, for it is read more than once. Repeated rows are separate pieces. An
    empty table gives an empty result.
    """
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    table = slots(plan_bins(histogram, capacity))
    keys = (table[:, 0] << 48) + table[:, 1]
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            slot = table[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            bin_, place_ = np.divmod(rank - slot[:, 1], slot[:, 2])
            added = [pa.array(slot[:, 3] + bin_), pa.array(slot[:, 4] + place_ * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *added], schema.names)

    return numbered(pieces).mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Tokenizes whole documents once, keeps the pieces, and packs them."""
    return pack(keep(tokenized_pieces(docs, tokenizer_path, capacity, with_ids=with_ids), "pieces"), capacity)
