"""Fill-in-middle examples against token patterns, and the offset set against sorted lists."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlens.llm import middle_fill

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.mark.parametrize(
    "offsets, kinds",
    [
        (range(0, 400_000, 97), {"ArrayContainer"}),
        (range(0, 200_000, 2), {"BitmapContainer", "ArrayContainer"}),
        (range(5, 150_000), {"RunContainer"}),
        ([0], {"ArrayContainer"}),
        ([*range(3000), *range(70_000, 200_000, 3), 900_000], {"RunContainer", "BitmapContainer", "ArrayContainer"}),
    ],
)
def test_select_gives_the_kth_offset(offsets, kinds):
    offsets = np.array(offsets)
    found = middle_fill.BoundarySet(offsets)
    assert {type(c).__name__ for c in found.containers} <= kinds and len(found) == len(offsets)
    for k in {0, len(offsets) - 1, *random.Random(1).choices(range(len(offsets)), k=300)}:
        assert found.select(k) == offsets[k]


def test_documents_are_cut_between_tokens_and_read_back(spark):
    pick = random.Random(6)
    texts = ["".join(pick.choices(["ab", " ", "\n", "\t\t", "é", "😀", "\xa0", "<", "S>", "P>"], k=pick.randint(0, 60))) for _ in range(300)]
    texts += ["", None, "a <S> b", "x" * 70_000 + " y" * 80_000, "  "]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "a b c", "x"), (3, texts[3], "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = middle_fill.fill_in_middle(frame).withColumn("text", middle_fill.restored(F.col("output"), F.col("form"))).collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted((str(i), t or "") for i, t, _ in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        ends = [0, *(m.end() for m in TOKEN.finditer(r.text))]
        digest = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        a, b, used, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
        assert r.n == len(ends) - 1
        if r.form == "plain":
            assert not r.text or used % 100 >= 50 or re.search("<[PSM]>", r.text)
            assert (r.prefix_chars, r.middle_chars, r.output) == (None, None, r.text)
            continue
        start, end = sorted((ends[a % len(ends)], ends[b % len(ends)]))
        p, m, s = r.text[:start], r.text[start:end], r.text[end:]
        assert (r.prefix_chars, r.middle_chars) == (len(p), len(m))
        assert r.output == (f"<S>{s}<P>{p}<M>{m}" if order % 100 < 80 else f"<P>{p}<S>{s}<M>{m}")
    assert middle_fill.fill_in_middle(frame.limit(0)).count() == 0
