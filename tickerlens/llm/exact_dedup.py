"""Exact deduplication by Grace hashing: spill by hash until a bucket fits an open-addressing table.

Texts are equal when they are identical without white space. Each task first
combines the copies it reads itself, so that a text with very many copies leaves a
task once. Spark then deals the distinct texts out by hash. A task that receives
more than its memory allows writes them to spill files by further bits of the hash
and treats each file the same way, until a file's distinct texts fit the table. The
table compares complete texts; a hash only says where to look.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.llm.common import slices, texts_of

WHITE_SPACE = b" \t\n\v\f\r"
TASK_BYTES = 64 << 20
FANOUT_BITS = 4
NO_ID = 2**63 - 1


class Copies(NamedTuple):
    """Copies of one text: its digest and content, the best row among them as (-characters, doc_id), and their number."""

    digest: bytes
    content: bytes
    best: tuple[int, int]
    count: int


class DigestCollision(ValueError):
    """Two different texts have the same SHA-256 digest."""


class CopyTable:
    """Open-addressing hash table (linear probing) from complete texts to their merged copies."""

    def __init__(self):
        self.slots = np.full(1024, -1, np.int64)
        self.rows: list[Copies] = []
        self.bytes = 0

    def add(self, row: Copies) -> None:
        at = self._find(row)
        if self.slots[at] >= 0:
            old = self.rows[self.slots[at]]
            self.rows[self.slots[at]] = old._replace(best=min(old.best, row.best), count=old.count + row.count)
            return
        self.slots[at] = len(self.rows)
        self.rows.append(row)
        self.bytes += len(row.content) + 300
        if 2 * len(self.rows) > len(self.slots):
            self.slots = np.full(4 * len(self.slots), -1, np.int64)
            for i, kept in enumerate(self.rows):
                self.slots[self._find(kept)] = i

    def _find(self, row: Copies) -> int:
        """The slot that holds the same text, or the free slot where it belongs."""
        mask = len(self.slots) - 1
        at = int.from_bytes(row.digest[-8:], "little") & mask
        while (i := self.slots[at]) >= 0:
            other = self.rows[i]
            if other.content == row.content:
                break
            if other.digest == row.digest:
                raise DigestCollision(row.digest.hex())
            at = (at + 1) & mask
        return int(at)


def merge_copies(rows: Iterable[Copies], task_bytes: int = TASK_BYTES, level: int = 0) -> Iterator[Copies]:
    """One row for each distinct text; at most about ``task_bytes`` of them are in memory at once."""
    rows, table = iter(rows), CopyTable()
    for row in rows:
        table.add(row)
        if table.bytes > task_bytes and len(table.rows) > 1 and FANOUT_BITS * level < 128:
            break
    else:
        yield from table.rows
        return
    with tempfile.TemporaryDirectory(prefix="copies-") as folder:
        files = [open(f"{folder}/{i}", "w+b") for i in range(1 << FANOUT_BITS)]
        try:
            for part in (table.rows, rows):
                for row in part:
                    bucket = int.from_bytes(row.digest[:16], "big") >> (FANOUT_BITS * level) & (len(files) - 1)
                    pickle.dump(tuple(row), files[bucket])
            del table
            for file in files:
                file.seek(0)
                yield from merge_copies(_spilled(file), task_bytes, level + 1)
                file.truncate(0)
        finally:
            for file in files:
                file.close()


def _spilled(file) -> Iterator[Copies]:
    while True:
        try:
            yield Copies(*pickle.load(file))
        except EOFError:
            return


def normalized(text: str) -> bytes:
    return text.encode().translate(None, WHITE_SPACE)


CONTENTS = T.StructType(
    [
        T.StructField("digest", T.BinaryType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("order", T.LongType()),
        T.StructField("keep_id", T.LongType()),
        T.StructField("group_size", T.LongType()),
    ]
)
MEMBERS = T.StructType(
    [T.StructField("doc_id", T.LongType()), T.StructField("digest", T.BinaryType()), T.StructField("own_order", T.LongType())]
)


def _batch(rows: list[Copies], with_content: bool) -> pa.RecordBatch:
    columns = [
        pa.array([r.digest for r in rows], pa.binary()),
        pa.array([r.content if with_content else None for r in rows], pa.binary()),
        pa.array([r.best[0] for r in rows], pa.int64()),
        pa.array([None if r.best[1] == NO_ID else r.best[1] for r in rows], pa.int64()),
        pa.array([r.count for r in rows], pa.int64()),
    ]
    return pa.RecordBatch.from_arrays(columns, CONTENTS.names)


def _batches(rows: Iterable[Copies], with_content: bool) -> Iterator[pa.RecordBatch]:
    part, size = [], 0
    for row in rows:
        part.append(row)
        size += len(row.content) * with_content + 100
        if size > 4 << 20:
            yield _batch(part, with_content)
            part, size = [], 0
    yield _batch(part, with_content)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = CopyTable()
    for batch in slices(batches):
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch)):
            content = normalized(text)
            best = (-len(text), NO_ID if doc_id is None else doc_id)
            table.add(Copies(hashlib.sha256(content).digest(), content, best, 1))
        if table.bytes > TASK_BYTES:
            yield from _batches(table.rows, True)
            table = CopyTable()
    yield from _batches(table.rows, True)


def _received(batches: Iterator[pa.RecordBatch]) -> Iterator[Copies]:
    for batch in slices(batches):
        for digest, content, order, doc_id, count in zip(*(c.to_pylist() for c in batch.columns)):
            yield Copies(digest, content, (order, NO_ID if doc_id is None else doc_id), count)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from _batches(merge_copies(_received(batches)), False)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = texts_of(batch)
        digests = pa.array([hashlib.sha256(normalized(t)).digest() for t in texts], pa.binary())
        orders = pa.array([-len(t) for t in texts], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), digests, orders], MEMBERS.names)


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Of equal texts the row with the most characters stays, then the smallest doc_id; a
    null doc_id comes last. Exactly one row of each group is kept, also where rows repeat
    its doc_id and length. A null text equals an empty one. Repeated rows count as often
    as they occur. Other columns are not read. No rows give no rows.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"])
    contents = rows.mapInArrow(_combine, CONTENTS).repartition("digest").mapInArrow(_merge, CONTENTS)
    groups = contents.select("digest", "order", "keep_id", "group_size")
    best = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("own_order") == F.col("order"))
    members = rows.mapInArrow(_digests, MEMBERS).join(groups, "digest").withColumn("best", best)
    # Only the best rows need to be told apart. The others are dealt out anew, however many copies a text has.
    members = members.withColumn("spread", F.when(~F.col("best"), F.xxhash64("doc_id"))).repartition("digest", "spread")
    nth = F.row_number().over(Window.partitionBy("digest", "spread").orderBy("doc_id"))
    return members.select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("best") & (nth == 1)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
