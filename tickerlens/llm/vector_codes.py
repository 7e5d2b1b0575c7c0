"""Vectors compressed to a few bytes: each part of a vector is replaced by the nearest entry of a codebook.

The codebooks are learnt by Lloyd's method with resident members. All parts of vectors
are dealt to owners by their position, their entry and a salt, which spreads an entry
that very many parts share. In every round each owner compares the parts that it holds
with the codebooks. Parts that keep their entry stay where they are stored, and only
those with another entry move, in one shuffle. Owners add up their members, and the
sums, one for each entry and component, give the next codebooks.

All arithmetic is in integers, so the result depends on neither order nor partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.llm.common import Scratch

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SALTS = 1024
EXACT_FLOAT = float(2**53)
MOST_LONG = 2**63 - 1

Codebooks = list[list[list[int]]]  # by position, entry and component


def integer_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, label, v) with v = floor(scale * x) for every component x.

    Leaves out rows without vec_id and vectors that are null or hold null or non-finite
    components. Integers beyond 64 bits become the largest or smallest one.
    """
    v = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    columns = [embeddings[c] for c in ("vec_id", "label", "embedding")]
    return embeddings.select(*columns).where(F.isnotnull("vec_id") & F.isnotnull("embedding") & finite).select("vec_id", "label", v.alias("v"))


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """The rows of ``lists`` as a matrix; missing components are 0."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every row, the first of equally near ones, and its squared distance, exactly."""
    most = max(float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (parts, book))
    kind = np.float64 if 4 * most * most * max(1, book.shape[1]) < EXACT_FLOAT else object  # else Python's integers
    a, b = parts.astype(kind), book.astype(kind)
    far = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    best = far.argmin(1)
    return best, far[np.arange(len(a)), best]


def _parts(vectors: DataFrame, width: int) -> DataFrame:
    """(position, entry, salt, part) of all vectors; no part has an entry yet."""
    size = width // PARTS
    padded = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v")))
    cut = F.array(*[F.slice(padded, i * size + 1, size) for i in range(PARTS)])
    salt = F.pmod(F.xxhash64("vec_id", "v"), F.lit(SALTS)).cast("int").alias("salt")
    return vectors.select(salt, F.posexplode(cut).alias("position", "part")).select("position", F.lit(-1).alias("entry"), "salt", "part")


def _assign(members: DataFrame, books: Codebooks) -> DataFrame:
    """``members`` with the nearest entry of each as ``next``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.array(book, np.int64) for book in books]
        for batch in batches:
            positions, parts = batch.column("position").to_numpy(), _matrix(batch.column("part"), tables[0].shape[1])
            found = np.zeros(len(positions), np.int32)
            for i, table in enumerate(tables):
                found[positions == i] = nearest(parts[positions == i], table)[0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "next"])

    return members.mapInArrow(find, "position int, entry int, salt int, part array<long>, next int")


def _sums(members: DataFrame) -> DataFrame:
    """(position, entry, n, sums): each entry's number of members and their sum by component."""
    parts = members.select("position", "entry", F.posexplode("part").alias("component", "x"))
    totals = parts.groupBy("position", "entry", "component").agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x"))
    return totals.groupBy("position", "entry").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("component", "x"))).alias("sums"))


def learn_codebooks(vectors: DataFrame, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for ``vectors`` (vec_id, v), which start from the ENTRIES smallest vec_ids.

    An entry without members stays as it is. Vectors shorter than the longest count as
    filled up with zeros. No vectors give empty codebooks.
    """
    vectors = vectors.select("vec_id", "v")
    width = -(-max(1, vectors.agg(F.max(F.size("v"))).first()[0] or 1) // PARTS) * PARTS
    first = vectors.orderBy("vec_id", "v").limit(ENTRIES).collect()
    start = np.zeros((len(first), width), np.int64)
    for row, r in zip(start, first):
        row[: len(r["v"])] = r["v"]
    books = [part.tolist() for part in np.split(start, PARTS, axis=1)]
    if not first:
        return books

    scratch = Scratch(vectors.sparkSession, "vector-parts")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = _parts(vectors, width)
    for i in range(rounds):
        assigned = scratch.keep(_assign(members, books), f"assigned-{i}")
        moving = assigned.where("next <> entry").select("position", F.col("next").alias("entry"), "salt", "part")
        moved = scratch.keep(moving.repartition(tasks, "position", "entry", "salt"), f"moved-{i}")
        if i:  # all members have been stored anew
            scratch.drop(f"assigned-{i - 1}", f"moved-{i - 1}")
        members = assigned.where("next = entry").drop("next").unionByName(moved)
        for r in _sums(members).collect():  # one row for each entry
            books[r["position"]][r["entry"]] = [int(s["x"]) // r["n"] for s in r["sums"]]
    scratch.clear()
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """(vec_id, label, code, error): two hex digits for each part, and the squared distance to the coded vector."""
    schema = T.StructType([*vectors.select("vec_id", "label").schema, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.array(book, np.int64) for book in books]
        for batch in batches:
            parts = np.split(_matrix(batch.column("v"), sum(t.shape[1] for t in tables)), PARTS, axis=1)
            codes, far = zip(*(nearest(part, table) for part, table in zip(parts, tables)))
            texts = [bytes(code).hex() for code in np.stack(codes, 1).astype(np.uint8)]
            errors = [min(int(e), MOST_LONG) for e in sum(far)]
            columns = [batch.column("vec_id"), batch.column("label"), pa.array(texts, pa.string()), pa.array(errors, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return vectors.select("vec_id", "label", "v").mapInArrow(find, schema)


def digest(books: Codebooks) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
