"""Near duplicates by SimHash, found with the generalised pigeonhole principle.

Two fingerprints that differ in at most r bits also differ in at most t[i] bits of
some group i of bits, if the sum of t[i] + 1 over all groups is r + 1. Bits that
often agree go into one group. Dynamic programming gives each group its own t[i]
(-1: the group is not probed) so that the estimated number of candidates is least.
Fingerprints that share a probed key are compared in numpy; every task passes on
only the links that connect its own fingerprints.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.llm.common import keep, slices, texts_of

BITS = 64
SHINGLE_WORDS = 3
MAX_DIFFERENCE = 3
HASH_SEED = 42
BUCKET_ROWS = 8192
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, words_each: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the text's word shingles; a bit is 1 if over half the hashes have it."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    n = max(1, len(words) - words_each + 1)
    starts, stops = [0, *(ends[: n - 1] + 1).tolist()], ends[min(words_each, len(words)) - 1 :].tolist()
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE], stops[at : at + HASHES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


FINGERPRINTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("fingerprint", T.LongType())])


def fingerprints(docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row's whole text; a text without words has fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array([fingerprint(t, words_each) for t in texts_of(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), found], FINGERPRINTS.names)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(compute, FINGERPRINTS)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits how many fingerprints have both set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS), np.int64)
        n = 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float64)
            both += (bits.T @ bits).astype(np.int64)
            n += len(bits)
        cells = np.append(both.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(cells))), pa.array(cells)], ["cell", "n"])

    sums = distinct.select("fingerprint").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    cells = np.zeros(BITS * BITS + 1)
    for row in sums.collect():
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(correlation: np.ndarray, groups: int) -> list[list[int]]:
    """Splits the bits into groups of even size, each grown by the free bit most correlated with it."""
    free, out = set(range(BITS)), []
    for i in range(groups):
        size = (BITS * (i + 1)) // groups - (BITS * i) // groups
        group = [max(free, key=lambda b: (correlation[b, list(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (correlation[b, group].sum(), -b)))
            free.discard(group[-1])
        out.append(sorted(group))
    return out


def probing_plan(n: int, both: np.ndarray, max_difference: int = MAX_DIFFERENCE) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds, at the least estimated number of keys and candidates.

    A bit set in a share p of the fingerprints differs in 2p(1-p) of all pairs; the
    distribution of a group's differing bits follows from these shares.
    """
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.outer(share * (1 - share), share * (1 - share))) + 1e-9
    correlation = np.abs(both / max(n, 1) - np.outer(share, share)) / spread
    best: tuple[float, list[tuple[list[int], int]]] | None = None
    for groups in range(1, max_difference + 2):
        bits = group_bits(correlation, groups)
        least = {0: (0.0, [])}  # spent part of max_difference + 1: cost, thresholds
        for group in bits:
            differing = np.zeros(len(group) + 1)
            differing[0] = 1
            for p in 2 * share[group] * (1 - share[group]):
                differing[1:] = differing[1:] * (1 - p) + differing[:-1] * p
                differing[0] *= 1 - p
            following: dict[int, tuple[float, list[int]]] = {}
            for (spent, (cost, chosen)), t in itertools.product(least.items(), range(-1, max_difference + 1)):
                keys = sum(comb(len(group), k) for k in range(t + 1))
                total = cost + 20 * n * keys + n * n / 2 * keys * differing[: t + 1].sum()
                now = spent + t + 1
                if now <= max_difference + 1 and (now not in following or total < following[now][0]):
                    following[now] = (total, [*chosen, t])
            least = following
        cost, thresholds = least[max_difference + 1]
        if best is None or cost < best[0]:
            best = (cost, [(g, t) for g, t in zip(bits, thresholds) if t >= 0])
    return best[1]


def _probe(plan: list[tuple[list[int], int]]):
    """Keys of fingerprints: a group's bits as they are, and with up to its threshold of them changed."""
    masks = [
        (i, sum(1 << b for b in group), sum(1 << b for b in changed))
        for i, (group, most) in enumerate(plan)
        for k in range(most + 1)
        for changed in itertools.combinations(group, k)
    ]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 20_000):
            values = batch.column(0).to_numpy().view(np.uint64)
            for i, kept, changed in masks:
                keys = (values & np.uint64(kept)) ^ np.uint64(changed)
                columns = [pa.array(np.full(len(keys), i, np.int32)), pa.array(keys.view(np.int64)), batch.column(0)]
                yield pa.RecordBatch.from_arrays(columns, ["part", "key", "fingerprint"])

    return probe


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For links a-b: every linked value with the smallest value that it is connected to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            moved = root != np.arange(len(nodes))
            return nodes[moved], nodes[root[moved]]
        root = new


def _compare(max_difference: int):
    """Compares fingerprints with the same bucket; rows come sorted by bucket."""

    def linked(bucket: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right, first = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.arange(len(value))
        for step in range(1, len(value)):
            first = first[first < len(value) - step]
            first = first[bucket[first] == bucket[first + step]]
            if not len(first):
                break
            a, b = value[first], value[first + step]
            near = np.bitwise_count((a ^ b).view(np.uint64)) <= max_difference
            near &= a != b
            left.append(a[near])
            right.append(b[near])
            if sum(map(len, left)) > 1 << 20:
                a, b = forest(np.concatenate(left), np.concatenate(right))
                left, right = [a], [b]
        return forest(np.concatenate(left), np.concatenate(right))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                new = (batch.column(i).to_numpy() for i in range(2))
                rest = tuple(np.concatenate(x) for x in zip(rest, new))
            if not len(rest[0]):
                continue
            cut = len(rest[0]) if batch is None else int(np.argmax(rest[0] == rest[0][-1]))
            a, b = linked(rest[0][:cut], rest[1][:cut])
            rest = tuple(x[cut:] for x in rest)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return compare


def links(distinct: DataFrame, max_difference: int = MAX_DIFFERENCE) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at ``max_difference`` or fewer differing bits.

    A key that over BUCKET_ROWS fingerprints share is dealt out in blocks; every two
    blocks meet in a bucket of their own.
    """
    plan = probing_plan(*bit_statistics(distinct), max_difference)
    keys = distinct.select("fingerprint").mapInArrow(_probe(plan), "part int, key long, fingerprint long")
    keys = keep(keys, "simhash-keys")
    large = keys.groupBy("part", "key").agg(F.count("*").alias("n")).where(F.col("n") > BUCKET_ROWS)
    large = large.select("part", "key", F.ceil(F.col("n") / BUCKET_ROWS).cast("int").alias("blocks"))
    dealt = keys.join(large, ["part", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.xxhash64("part", "key", F.least(i, own), F.greatest(i, own)))
    buckets = dealt.select(F.explode(meets).alias("bucket"), "fingerprint")
    buckets = buckets.repartition("bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(_compare(max_difference), "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(node, root): every linked node with the smallest node connected to it.

    Alternates large-star and small-star steps; each keeps at most as many edges as before.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = keep(edges, "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = keep(small.select("e.*").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, max_difference: int = MAX_DIFFERENCE) -> DataFrame:
    """(doc_id, fingerprint, root, component_id) for every row of ``docs``.

    Rows are connected through fingerprints that differ in ``max_difference`` or fewer
    bits. ``component_id`` is the smallest doc_id among connected rows (null if all are
    null) and ``root`` their smallest fingerprint. Texts without words are connected with
    each other. Repeated rows each give a row; no rows give no rows.
    """
    prints = keep(fingerprints(docs, words_each), "fingerprints")
    distinct = keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = components(links(distinct, max_difference))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
    rooted = rooted.select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(ids, "root").select("fingerprint", "root", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "root", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS, max_difference: int = MAX_DIFFERENCE) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that of the smallest doc_id.

    Where that doc_id is repeated within a group, one of its rows stays.
    """
    found = near_duplicates(docs, words_each, max_difference)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("fingerprint", "root").distinct()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = pa.array([fingerprint(t, words_each) for t in texts_of(batch)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), prints], ["row", "doc_id", "fingerprint"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs["doc_id"], docs["text"])
    schema = T.StructType([rows.schema["row"], rows.schema["doc_id"], FINGERPRINTS["fingerprint"]])
    ids = found.select("root", "component_id").distinct()
    marked = rows.mapInArrow(mark, schema).join(first, "fingerprint").join(ids, "root")
    return marked.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).dropDuplicates(["root"]).select("row.*")
