"""Exact top-k inner-product search by a three-phase uniform threshold.

Every vector is cut into slices of its components, and each slice is scored on its
own. 1: every slice gives each query's k best entries by the slice's score; their
complete scores give a value that the k-th best score reaches at least. 2: a score
that high has a slice score of at least that value divided by the number of slices;
this cutoff goes with the queries to all slices, which collect every entry that
reaches it. 3: complete scores of the collected entries give the exact result.

Queries meet all vectors in blocks, with a matrix product for every two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.common import keep

SLICES = 2
VECTORS_PER_BLOCK = 2048
QUERIES_PER_BLOCK = 512
EXACT_FLOAT = float(2**53)
BLOCKS = "block long, slice int, ids binary, parts binary"


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v) with v = floor(scale * x) for every component x.

    Leaves out rows without vec_id and vectors that are null or empty or hold null or
    non-finite components. Of several vectors with one vec_id the smallest counts.
    """
    v = F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double")))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = embeddings.select(embeddings["vec_id"].cast("long").alias("vec_id"), embeddings["embedding"])
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    return rows.select("vec_id", v.alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))


def _blocks(vectors: DataFrame, rows: int, width: int) -> DataFrame:
    """Vectors packed into blocks of at most ``rows``, one row for each slice; missing components are 0."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids, lists = part.column(0).to_numpy(), part.column(1)
                sizes = np.diff(lists.offsets.to_numpy())
                matrix = np.zeros((len(ids), width), np.int64)
                matrix[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
                block = int(ids[0])
                for i, part_ in enumerate(np.array_split(matrix, SLICES, axis=1)):
                    columns = [[block], [i], [ids.tobytes()], [part_.tobytes()]]
                    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["block", "slice", "ids", "parts"])

    return vectors.select("vec_id", "v").mapInArrow(pack, BLOCKS)


def _scores(queries: bytes, vectors: bytes, n_queries: int, n_vectors: int) -> np.ndarray:
    """Exact integer products; in floating point where all sums are exact there."""
    a = np.frombuffer(queries, np.int64).reshape(n_queries, -1)
    b = np.frombuffer(vectors, np.int64).reshape(n_vectors, -1)
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < EXACT_FLOAT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _entries(k: int):
    """Each query's entries in a block: those at or over its cutoff, or the k best while it has none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                queries, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                scores = _scores(row["query_parts"], row["parts"], len(queries), len(ids))
                own = queries[:, None] == ids
                if row["cutoffs"] is None:
                    scores[own] = np.iinfo(np.int64).min
                    least = np.partition(scores, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
                else:
                    cutoffs = dict(zip(*(np.frombuffer(x, np.int64) for x in row["cutoffs"])))
                    least = np.array([cutoffs.get(q, np.iinfo(np.int64).min) for q in queries.tolist()])
                q, v = np.nonzero((scores >= least[:, None]) & ~own)
                if row["cutoffs"] is None and len(q) > k * len(queries):  # ties with the k-th: any k of them do
                    nth = np.arange(len(q)) - np.searchsorted(q, q)
                    best = np.lexsort((-scores[q, v], q))
                    q, v = q[best][nth < k], v[best][nth < k]
                columns = [queries[q], ids[v], np.full(len(q), row["slice"], np.int32), scores[q, v]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "slice", "part_score"])

    return find


def _meet(query_blocks: DataFrame, blocks: DataFrame, cutoffs: DataFrame | None, k: int) -> DataFrame:
    """Entries (query_id, vec_id, slice, part_score) of all queries against all vectors."""
    own = query_blocks.select(F.col("block").alias("query_block"), "slice", F.col("ids").alias("query_ids"), F.col("parts").alias("query_parts"))
    if cutoffs is None:
        own = own.withColumn("cutoffs", F.lit(None).cast("array<binary>"))
    else:
        own = own.join(cutoffs, "query_block")
    every = query_blocks.groupBy("slice").agg(F.collect_list("block").alias("query_blocks"))
    dealt = blocks.join(every, "slice").select("slice", "ids", "parts", F.explode("query_blocks").alias("query_block"))
    pairs = dealt.join(own, ["query_block", "slice"]).drop("query_block")
    return pairs.mapInArrow(_entries(k), "query_id long, vec_id long, slice int, part_score long")


def _complete(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """(query_id, vec_id, score) with the inner product of the whole vectors."""
    a = vectors.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    products = F.zip_with("q", "v", lambda x, y: F.coalesce(x * y, F.lit(0)))
    score = F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x)
    return pairs.join(vectors, "vec_id").join(a, "query_id").select("query_id", "vec_id", score.alias("score"))


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _pack_cutoffs(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        pairs = [[np.array(q, np.int64).tobytes(), np.array(c, np.int64).tobytes()] for q, c in zip(*(batch.column(i).to_pylist() for i in (1, 2)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(pairs, pa.list_(pa.binary()))], ["query_block", "cutoffs"])


def top_k(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k vectors of the highest inner product.

    ``vectors`` is a table (vec_id, v) of integer vectors with unique ids, and ``is_query``
    a condition on it. A query isn't its own result; ties go to the smaller vec_id. With
    fewer than k other vectors all are returned. Equal vectors score alike, so only the
    k + 1 smallest ids of each distinct vector can be results and are searched.
    """
    vectors = keep(vectors.select("vec_id", "v"), "vectors")
    width = vectors.agg(F.max(F.size("v"))).first()[0] or SLICES
    same = Window.partitionBy("v").orderBy("vec_id")
    searched = vectors.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)
    blocks = keep(_blocks(searched, VECTORS_PER_BLOCK, width), "vector-blocks")
    query_blocks = keep(_blocks(vectors.where(is_query), QUERIES_PER_BLOCK, width), "query-blocks")

    nth = Window.partitionBy("query_id", "slice").orderBy(F.desc("part_score"), "vec_id")
    lists = _meet(query_blocks, blocks, None, k).withColumn("nth", F.row_number().over(nth)).where(F.col("nth") <= k)
    known = _ranked(_complete(lists.select("query_id", "vec_id").distinct(), vectors), k)
    reached = known.where(F.col("rank") == k).select("query_id", F.floor(F.col("score") / SLICES).alias("cutoff"))

    members = query_blocks.where("slice = 0").mapInArrow(_members, "query_block long, query_id long")
    cutoffs = members.join(reached, "query_id").groupBy("query_block").agg(F.collect_list(F.struct("query_id", "cutoff")).alias("c"))
    cutoffs = cutoffs.select("query_block", F.col("c.query_id").alias("q"), F.col("c.cutoff").alias("c"))
    packed = cutoffs.mapInArrow(_pack_cutoffs, "query_block long, cutoffs array<binary>")
    everyone = query_blocks.where("slice = 0").select(F.col("block").alias("query_block")).join(packed, "query_block", "left")
    none = F.array(F.lit(b""), F.lit(b""))
    packed = keep(everyone.select("query_block", F.coalesce("cutoffs", none).alias("cutoffs")), "cutoffs")

    found = _meet(query_blocks, blocks, packed, k).select("query_id", "vec_id").distinct()
    return _ranked(_complete(found, vectors), k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, ids in zip(batch.column("block").to_pylist(), batch.column("ids").to_pylist()):
            ids = np.frombuffer(ids, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), block)), pa.array(ids)], ["query_block", "query_id"])
