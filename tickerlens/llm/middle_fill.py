"""Fill-in-middle examples: documents rearranged so that a model learns to write what is missing between two parts.

A text is cut at two places between tokens. Every place where it may be cut is kept in an
ordered set of offsets, which is stored like a Roaring bitmap: offsets are grouped by
their upper bits into containers, and a container is a sorted array, a bitmap or a list
of runs, whichever is smallest. The place after the k-th token is the set's k-th offset:
the cumulative sizes of the containers lead to the container, and a select within it to
the offset.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.common import slices, texts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LOW_BITS = 16
EXAMPLES = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class ArrayContainer:
    """Offsets as a sorted array."""

    def __init__(self, lows: np.ndarray):
        self.lows = lows.astype(np.uint16)
        self.bytes = self.lows.nbytes

    def select(self, k: int) -> int:
        return int(self.lows[k])


class BitmapContainer:
    """Offsets as set bits, with the number of bits before each word of 64."""

    bytes = (1 << LOW_BITS) // 8

    def __init__(self, lows: np.ndarray):
        bits = np.zeros(1 << LOW_BITS, np.uint8)
        bits[lows] = 1
        self.words = np.packbits(bits, bitorder="little").view(np.uint64)
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, side="right"))
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        within = k - (int(self.before[word - 1]) if word else 0)
        return word * 64 + int(np.flatnonzero(bits)[within])


class RunContainer:
    """Offsets as runs of neighbours: where each starts, and how many offsets lie in the runs up to it."""

    def __init__(self, lows: np.ndarray):
        first = np.flatnonzero(np.diff(lows, prepend=-2) != 1)
        self.starts, self.until = lows[first], np.append(first[1:], len(lows))
        self.bytes = 4 * len(first) + 2

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.until, k, side="right"))
        return int(self.starts[run]) + k - (int(self.until[run - 1]) if run else 0)


def container(lows: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted offsets below 2 ** LOW_BITS."""
    sizes = {ArrayContainer: 2 * len(lows), BitmapContainer: BitmapContainer.bytes}
    sizes[RunContainer] = 4 * int(np.count_nonzero(np.diff(lows, prepend=-2) != 1)) + 2
    return min(sizes, key=sizes.get)(lows)


class BoundarySet:
    """A set of offsets that gives its k-th smallest."""

    def __init__(self, offsets: np.ndarray):
        highs = offsets >> LOW_BITS
        first = np.flatnonzero(np.diff(highs, prepend=-1))
        self.highs, self.until = highs[first], np.append(first[1:], len(offsets))
        self.containers = [container(part & ((1 << LOW_BITS) - 1)) for part in np.split(offsets, first[1:])]

    def __len__(self) -> int:
        return int(self.until[-1])

    def select(self, k: int) -> int:
        i = int(np.searchsorted(self.until, k, side="right"))
        return (int(self.highs[i]) << LOW_BITS) + self.containers[i].select(k - (int(self.until[i - 1]) if i else 0))


def token_ends(text: str) -> np.ndarray:
    """0 and the offset after every token: a word with the white space before it, or white space at the end."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    word = (points != 32) & (points - np.uint32(9) > 4)  # wraps around below 9
    ends = np.flatnonzero(word[:-1] & ~word[1:]) + 1
    return np.concatenate([[0], ends, [len(points)]]) if len(points) else np.zeros(1, np.int64)


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four repeatable numbers for a document; without an id they depend on the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: str, doc_id: int | None, seed: int, share: int, suffix_first: int) -> tuple:
    """One document's row of EXAMPLES without its id."""
    ends = BoundarySet(token_ends(text))
    n = len(ends) - 1
    a, b, used, order = draws(seed, doc_id)
    if not text or used % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, end = (ends.select(k) for k in sorted((a % (n + 1), b % (n + 1))))
    before, middle, after = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        return n, "spm", start, end - start, f"{SUFFIX}{after}{PREFIX}{before}{MIDDLE}{middle}"
    return n, "psm", start, end - start, f"{PREFIX}{before}{SUFFIX}{after}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Every document as a training text: (doc_id, n, form, prefix_chars, middle_chars, output).

    ``n`` is the number of tokens. ``share`` in a hundred documents are rearranged, and of
    these ``suffix_first`` in a hundred begin with the suffix (form ``spm``), the others
    with the prefix (``psm``). Empty and null texts and texts that hold one of the three
    marks stay as they are (``plain``, with null lengths). The choice depends on the seed
    and doc_id only, so rows with the same doc_id are cut alike. One row per row of
    ``docs``, whose other columns are not read.
    """

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [column.split()[0] for column in EXAMPLES.split(", ")]
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in slices(batches):
            ids = batch.column("doc_id").to_pylist()
            rows = [rearranged(t, i, seed, share, suffix_first) for i, t in zip(ids, texts_of(batch))]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), docs["text"]).mapInArrow(rearrange, EXAMPLES)


def restored(output: Column, form: Column) -> Column:
    """The original text of an example, from its output and form alone."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    psm = F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))
    spm = F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
