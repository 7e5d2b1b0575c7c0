"""Quality rules against plain counts, and the corpus comparison on texts made up for it."""

import random
import re

import pytest

from tickerlens.llm import target_likeness


def plain_counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_ones(spark):
    pick = random.Random(8)
    texts = ["".join(pick.choices(["a ", "b ", "c\n", "\t", "é😀", "#<", "\xa0", "\x1c", "\n"], k=pick.randint(0, 90))) for _ in range(200)]
    texts += ["", None, "a b c d e", "a a a a a a", "x y z w v u " * 300]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "a b", 0), (2, texts[2], 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, words int")
    found = target_likeness.judge(frame, frame.select("doc_id")).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = sorted((str(r.doc_id), *(r[n] for n in names)) for r in found)
    assert got == sorted((str(i), *plain_counts(t or "")) for i, t, _ in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed and r.score >= target_likeness.LEAST_SCORE)
    assert target_likeness.judge(frame.limit(0), frame.select("doc_id").limit(0)).count() == 0


@pytest.mark.parametrize("broadcast", [10**6, 0])
def test_texts_unlike_the_trusted_ones_go(spark, monkeypatch, broadcast):
    monkeypatch.setattr(target_likeness, "BROADCAST_IDS", broadcast)
    pick = random.Random(9)
    starts = [pick.randrange(300) for _ in range(400)]  # made up: 60 words in a row from one of two fixed texts
    texts = [" ".join(f"{'word' if i % 4 else 'buy'}{n % 300}" for n in range(start, start + 60)) for i, start in enumerate(starts)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = docs.where("doc_id < 200 AND doc_id % 4 <> 0").select("doc_id")
    found = target_likeness.judge(docs, trusted).collect()
    assert all(r.kept == (r.doc_id % 4 != 0) for r in found)
    assert all(r.kept for r in target_likeness.judge(docs, trusted.limit(0)).collect())
