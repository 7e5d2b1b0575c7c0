"""Vector codes against a plain version of Lloyd's method, on small rows that include odd ones."""

import random

import numpy as np
import pytest

from tickerlens.llm import vector_codes


def plain_lloyd(vectors: list[list[int]], rounds: int) -> tuple[list, list[str], list[int]]:
    """Codebooks, codes and errors, one part and one entry at a time; vectors are in the order of their ids."""
    size, books, codes, errors = len(vectors[0]) // 4, [], [""] * len(vectors), [0] * len(vectors)
    for p in range(4):
        parts = [v[p * size : (p + 1) * size] for v in vectors]
        book = [list(x) for x in parts[:256]]

        def nearest(part, book=book):
            return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

        for _ in range(rounds):
            members = {}
            for part in parts:
                members.setdefault(nearest(part)[1], []).append(part)
            for i, own in members.items():
                book[i] = [sum(x) // len(own) for x in zip(*own)]
        for i, part in enumerate(parts):
            far, entry = nearest(part)
            codes[i] += f"{entry:02x}"
            errors[i] += far
        books.append(book)
    return books, codes, errors


def test_codes_equal_plain_lloyd(spark):
    pick = random.Random(4)
    centres = [[pick.uniform(-1, 1) for _ in range(8)] for _ in range(40)]
    rows = [(i, [c + pick.gauss(0, 0.1) for c in pick.choice(centres)], "a") for i in range(500)]
    rows += [(i, centres[0], None) for i in range(500, 700)]  # one vector that very many rows share
    odd = [(900, None, "a"), (901, [None] * 8, "a"), (902, [float("nan")] * 8, "a"), (903, [float("inf")] * 8, "a"), (None, [1.0] * 8, "a")]
    frame = spark.createDataFrame(pick.sample(rows + odd, len(rows + odd)), "vec_id long, embedding array<double>, label string")
    vectors = vector_codes.integer_vectors(frame)
    known = {r.vec_id: r.v for r in vectors.collect()}
    assert sorted(known) == list(range(700))
    books, codes, errors = plain_lloyd([known[i] for i in range(700)], rounds=4)
    assert vector_codes.learn_codebooks(vectors) == books
    coded = {r.vec_id: (r.code, r.error) for r in vector_codes.encode(vectors, books).collect()}
    assert coded == dict(enumerate(zip(codes, errors)))


def test_short_repeated_and_huge_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0], 1), (1, [1.0, 2.0, 3.0], 1), (2, [], 2), (3, [1e30] * 5, None)]
    vectors = vector_codes.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    coded = vector_codes.encode(vectors, vector_codes.learn_codebooks(vectors))
    assert sorted((r.vec_id, r.error) for r in coded.collect()) == [(1, 0), (1, 0), (2, 0), (3, 0)]
    none = vectors.limit(0)
    assert vector_codes.encode(none, vector_codes.learn_codebooks(none)).count() == 0


@pytest.mark.parametrize("scale", [10, 2**40])
def test_nearest_is_exact_and_takes_the_first_of_equals(scale):
    parts = np.array([[3, 0], [2, 1]]) * scale
    book = np.array([[1, 0], [5, 0], [1, 0]]) * scale
    found, far = vector_codes.nearest(parts, book)
    assert found.tolist() == [0, 0] and [int(x) for x in far] == [4 * scale**2, 2 * scale**2]
