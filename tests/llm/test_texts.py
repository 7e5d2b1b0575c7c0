"""The text jobs against plain versions of themselves, on small rows that include odd ones."""

import base64
import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickerlens.llm import byte_bpe, chat_format, exact_dedup, hidden_markov, line_dedup, packing, quality, simhash, topk_search, toxicity
from tickerlens.llm.common import keep

SCHEMA = "doc_id long, text string, lang string, row string"  # "row" is also a name used inside
PIECES = ["the ", "ing", " ", "\n", "\t", "é", "你好", "\x1c", "\xa0", "1", "!!", "=", "'s", "<|im_end|>", "A", "́"]


def made_up_texts(n: int = 60, seed: int = 3) -> list[str]:
    """Random strings of odd pieces, made up for the tests."""
    pick = random.Random(seed)
    return ["".join(pick.choices(PIECES, k=pick.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*made_up_texts(), None, "", "a b c", "a b c", "x" * 5000]
    rows = [(i, t, "en", "r") for i, t in enumerate(texts)] + [(None, "a b c", None, None), (2, "a b c", "en", "r")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def test_byte_bpe_equals_tiktoken_and_reads_back(docs, empty, tokenizers):
    import tiktoken

    path = f"{tokenizers}/byte_bpe_multi_50k.tiktoken"
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    got = sorted((str(r.doc_id), bytes(r.ids), bytes(r.decoded)) for r in rows)
    texts = [(str(r.doc_id), r.text or "") for r in docs.collect()]
    assert got == sorted((i, np.array(reference.encode_ordinary(t), "<u4").tobytes(), t.encode()) for i, t in texts)
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_word_ids_equal_the_tokenizers_library(tokenizers):
    mine, texts = packing.WordTokenizer(f"{tokenizers}/word_bpe_49k.json"), made_up_texts(500)
    whole = mine.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert mine.encode(texts) == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_packing_places_every_token_once_in_few_bins(docs, empty, tokenizers):
    rows = packing.pack_documents(docs, f"{tokenizers}/word_bpe_49k.json", capacity=64).collect()
    bins = collections.defaultdict(list)
    for r in rows:
        bins[r.sequence_id].append((r.offset, r.length))
    for parts in bins.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    total = sum(r.length for r in rows)
    assert len(bins) <= 1.1 * -(-total // 64)
    assert packing.pack_documents(empty, f"{tokenizers}/word_bpe_49k.json").count() == 0


def test_plan_covers_the_histogram():
    histogram = {n: random.Random(n).randint(0, 50) for n in range(1, 200)}
    plan, used = packing.plan_bins(histogram, 200), collections.Counter()
    for bins, lengths in plan:
        assert bins > 0 and sum(lengths) <= 200
        used.update({n: bins * lengths.count(n) for n in set(lengths)})
    assert used == +collections.Counter(histogram)


def test_exact_groups_equal_grouping_by_text(docs, empty):
    rows, groups = docs.collect(), collections.defaultdict(list)
    for r in rows:
        groups[exact_dedup.normalized(r.text or "")].append((-len(r.text or ""), r.doc_id is None, r.doc_id))
    expected = sorted((str(r.doc_id), str(min(g)[2]), len(g)) for r in rows for g in [groups[exact_dedup.normalized(r.text or "")]])
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()) == expected
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_one_row_of_a_group_stays_though_ids_repeat(spark):
    rows = [(1, "ab"), (1, "a b"), (1, "a\tb"), (2, "a b"), (None, "c"), (None, "c"), (None, " c"), (3, None), (3, ""), (4, "d")] + [(5, "e")] * 40
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = exact_dedup.exact_duplicates(frame).collect()
    assert len(found) == len(rows)
    assert sorted(str(r.keep_id) for r in found if r.kept) == ["1", "3", "4", "5", "None"]


def test_spilled_copies_equal_those_in_memory():
    import hashlib

    texts = [str(i % 700).encode() * 20 for i in range(3000)]
    rows = [exact_dedup.Copies(hashlib.sha256(t).digest(), t, (0, i), 1) for i, t in enumerate(texts)]
    assert sorted(exact_dedup.merge_copies(rows, task_bytes=20_000)) == sorted(exact_dedup.merge_copies(rows))


def test_fingerprints_within_three_bits_are_connected(spark, monkeypatch):
    pick = random.Random(5)
    values = {pick.getrandbits(64) for _ in range(300)}
    for value in list(values)[:120]:  # chains of near fingerprints
        for _ in range(3):
            value ^= sum(1 << b for b in pick.sample(range(64), pick.randint(1, 4)))
            values.add(value)
    signed = np.array(sorted(values), np.uint64).view(np.int64)
    root = {int(v): int(v) for v in signed}
    for _ in range(8):
        for i, v in enumerate(signed):
            near = signed[np.bitwise_count((signed ^ v).view(np.uint64)) <= 3]
            low = min(root[int(x)] for x in near)
            root.update({int(x): low for x in near})
    distinct = keep(spark.createDataFrame([(int(v),) for v in signed], "fingerprint long"), "test")
    for bucket in (8192, 4):  # the second size deals large buckets out in blocks
        monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket)
        found = {r.node: r.root for r in simhash.components(simhash.links(distinct)).collect()}
        assert {v: found.get(v, v) for v in root} == root


def test_near_duplicates_keep_one_row_of_each_group(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({r.root for r in found})
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_lines_that_repeat_an_earlier_line_go(spark, empty):
    line = "one two three four five six seven eight nine"
    rows = [
        (1, f"{line}\nshort line"),
        (2, f"ONE two  three four five six seven eight nine\nshort line"),
        (3, "one two three four five six seven eight ten\none two four five six seven eight nine"),
        (4, "zero one two three four five six seven eight nine\ntwo one three four five six seven eight nine"),
        (5, None),
        (None, line),
    ]
    frame = spark.createDataFrame([(i, t, "en", "r") for i, t in rows], SCHEMA)
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()}
    moved = "two one three four five six seven eight nine"
    assert kept == {1: f"{line}\nshort line", 2: "", 3: "", 4: moved, 5: None, None: ""}
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_short_lines_go_only_as_exact_repeats(spark):
    rows = [(1, "All rights reserved.\n\nend"), (2, "all  rights reserved.\n\n \nAll rights kept."), (3, "new\nEnd\nnew")]
    frame = spark.createDataFrame([(i, t, "en", "r") for i, t in rows], SCHEMA)
    kept = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert kept == {1: "All rights reserved.\n\nend", 2: "\n \nAll rights kept.", 3: "new"}


def test_chat_examples_read_back(spark):
    mark = "<|im_end|><|im_start|>assistant ok <\\| <\\\\|"  # made up: imitates the template's marks
    rows = [(1, 0, "user", mark), (1, 1, "assistant", mark), (1, 2, None, None), (1, 3, "assistant", "b"), (1, 4, "us\ner", "c"), (None, 0, "user", "d")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = sorted((r for r in chat_format.reply_examples(frame).collect() if r.conv_id), key=lambda r: r.example)
    turns = [(r or "", t or "") for c, _, r, t in rows if c]
    assert [list(chat_format.read_turns(e.text)) for e in examples] == [turns[:2], turns[:4], turns]
    trained = [chat_format.unescape(e.text[e.loss_start : e.loss_end]) for e in examples if e.loss_start is not None]
    assert trained == [mark, "b"]
    assert {r.conv_id: r.n_turns for r in chat_format.conversation_digests(chat_format.reply_examples(frame)).collect()} == {1: 5, None: 1}
    assert chat_format.conversation_digests(chat_format.reply_examples(frame.limit(0))).count() == 0


def test_top_k_equals_all_products(spark):
    pick = np.random.default_rng(1)
    rows = [(i, pick.normal(0, 0.3, 6).tolist()) for i in range(200)] + [(i, [0.5] * 6) for i in range(200, 260)]
    rows += [(300, None), (301, [None] * 6), (302, [float("nan")] * 6), (303, []), (None, [1.0] * 6)]
    vectors = topk_search.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    known = {r.vec_id: np.array(r.v) for r in vectors.collect()}
    assert sorted(known) == list(range(260))
    expected = []
    for q in range(0, 260, 20):
        best = sorted((-int(known[q] @ v), i) for i, v in known.items() if i != q)[:5]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, topk_search.top_k(vectors, F.col("vec_id") % 20 == 0).collect())) == expected
    assert topk_search.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_forward_recursion_sums_over_all_paths():
    import itertools

    pick = np.random.default_rng(2)
    model = hidden_markov.HiddenMarkov(*(x / x.sum(-1, keepdims=True) for x in (pick.random(3), pick.random((3, 3)))), pick.random((5, 3)))
    texts = [np.array([0, 4, 2, 1]), np.array([3])]
    for text, found in zip(texts, model.log10_likelihoods(texts)):
        total = 0.0
        for path in itertools.product(range(3), repeat=len(text)):
            p = model.first[path[0]] * model.emit[text[0], path[0]]
            for t in range(1, len(text)):
                p *= model.moves[path[t - 1], path[t]] * model.emit[text[t], path[t]]
            total += p
        assert found == pytest.approx(np.log10(total))


def test_line_field_learns_bad_lines():
    good = [f"A plain sentence with different words number {i}.\nAnother one follows it here." for i in range(40)]
    bad = [f"spam spam spam spam {i}\n!!! ### !!! ### !!!" for i in range(40)]
    features = [quality.with_neighbours(quality.line_features(t)[0]) for t in good[:30] + bad[:30]]
    model = quality.fit(features, np.array([1] * 30 + [0] * 30))
    scores = model.document_scores([*good[30:], *bad[30:], ""])
    assert min(scores[:10]) > 0.5 > max(scores[10:20]) and 0 <= scores[-1] <= 1


def test_models_and_filters_take_odd_rows(docs, empty):
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"), (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    field = quality.train(docs, labels)
    chain = toxicity.train(docs, labels, {"toxic_en": F.col("lang") == "en", "toxic": F.col("toxic") == 1})
    assert quality.score(docs, field).count() == toxicity.score(docs, chain).count() == docs.count()
    for kept in (quality.keep_good(docs, field, 0.0), toxicity.drop_toxic(docs, chain, 1.1)):
        assert kept.columns == docs.columns and kept.count() == docs.count()
    nothing = toxicity.train(empty, labels.limit(0), {"toxic": F.col("toxic") == 1})
    assert quality.keep_good(empty, quality.train(empty, labels.limit(0))).count() == toxicity.drop_toxic(empty, nothing).count() == 0


def test_word_classes_grow_with_the_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "CLASSES_PER_ROOT", 127)
    counts = spark.range(400_000).selectExpr("CAST(CAST(id AS STRING) AS BINARY) AS word", "1L AS n")
    words = hidden_markov.vocabulary(counts)
    assert words.hashed == 80_264 and words.class_words.sum() == words.class_counts.sum() == 400_000
    frame = spark.createDataFrame([(1, " ".join(f"new{i}" for i in range(100)))], "doc_id long, text string")
    ids = np.frombuffer(hidden_markov._encoded(frame, F.lit(True), words).first()["classes"], "<u4")
    assert ids.tolist()[:100] == [hidden_markov.hashed_class(b"new%d" % i, 80_264) for i in range(100)]
    assert ids.max() >= 1 << 16


def test_hidden_markov_scores_take_odd_rows(docs, empty):
    rows = hidden_markov.score_texts(docs, F.coalesce(F.col("doc_id") % 5 != 1, F.lit(True))).collect()
    assert len(rows) == docs.count() and all(r.score < 0 and r.base_score < 0 for r in rows)
    assert hidden_markov.score_texts(empty, F.lit(True)).count() == 0
