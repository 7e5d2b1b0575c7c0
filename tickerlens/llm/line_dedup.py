"""Near-duplicate lines across a corpus, found by the word sequences that they share.

Two lines are near duplicates when inserting, deleting or replacing one word in ten, and
one at least, turns one into the other; case and white space don't count. An edit changes
one place of a line, so it can't change two sequences of SEQUENCE_WORDS words that don't
overlap. A line's join keys are its sequences of least hash, up to the first that makes one
more of them free of overlap than there may be edits. Of two near lines, take the one whose
keys end at the smaller hash: the edits leave one of its keys unchanged, and the other line
has that among its own keys. So no pair of near lines is without a common key.

Most near lines are found by comparing each line with the earliest one of each key. Only
the others are compared with every earlier line that has a key in common. The edit
distance of the whole lines decides. All of it runs in Spark's own expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.common import keep

#: Shorter lines are often alike by chance and only go as exact repeats.
LEAST_WORDS = 8
#: Near duplicates may differ in one of so many words.
WORDS_PER_EDIT = 10
#: Any line of LEAST_WORDS words or more keeps one of its sequences of so many words when it is edited.
SEQUENCE_WORDS = 4
#: Lines that make up at least this share of all lines are joined apart from the others, without a shuffle.
COMMON_SHARE = 1 / 2000
#: Tables of documents' lines are sent to every task up to so many bytes, larger ones are joined by shuffling.
BROADCAST_BYTES = 64 << 20
DOCUMENT_BYTES, LINE_BYTES = 100, 40

#: A sequence's hash and place share one number, which sorts faster than a pair. It leaves room for 16 million words a line.
PLACE_BITS = 24


def _doc() -> Column:
    """A document's key, which also is its place in the order of documents."""
    return F.struct(F.isnull("doc_id").alias("last"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def _place() -> Column:
    """A line's place in the order of all lines."""
    return F.struct(F.col("doc").alias("doc"), F.col("line_no").alias("line_no"))


def _single_spaced(text: Column | str) -> Column:
    """``text`` with one space for each run of white space within a line."""
    text = F.col(text) if isinstance(text, str) else text
    uneven = [text.contains(space) for space in ("  ", "\t", "\v", "\f", "\r")]  # much faster than the expression
    return F.when(reduce(or_, uneven), F.regexp_replace(text, r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")).otherwise(text)


def _plain(line: Column | str) -> Column:
    """Lower-case ``line`` with one space between words."""
    return F.lower(F.trim(_single_spaced(line)))


def _sized(df: DataFrame, lines: str) -> DataFrame:
    """A stored table, marked for broadcast if its documents and their lists ``lines`` are small enough."""
    size = df.agg(F.coalesce(F.sum(DOCUMENT_BYTES + LINE_BYTES * F.size(lines)), F.lit(0))).first()[0]
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: its place, a 128-bit hash of its words, and its join keys as ``pieces``.

    Lines of fewer than LEAST_WORDS words have no pieces.
    """
    # The key is made first: beside the explode, the whole text would be hashed for every line. The outer explode
    # keeps Spark from testing the array in a filter of its own, which would split every text several times.
    texts = docs.select(_doc().alias("doc"), F.split(_single_spaced("text"), "\n").alias("lines"))
    lines = texts.select("doc", F.posexplode_outer("lines").alias("line_no", "line")).withColumn("line", F.lower(F.trim("line"))).where("line <> ''")
    hashes = [F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b")]
    words = lines.select("doc", "line_no", *hashes, F.transform(F.split("line", " "), lambda w: F.xxhash64(w)).alias("words"))
    least = words.select("doc", "line_no", "a", "b", _edits("words").alias("edits"), F.when(F.size("words") >= LEAST_WORDS, _least_sequences("words")).alias("least"))
    apart = least.withColumn("apart", _apart("least"))
    last = F.when(F.size("apart") > F.col("edits"), F.element_at("apart", -1))
    keys = F.transform(F.filter("least", lambda s: F.isnull("last") | (s <= F.col("last"))), lambda s: F.shiftright(s, PLACE_BITS))
    return apart.withColumn("last", last).select("doc", "line_no", "a", "b", F.array_distinct(keys).alias("pieces"))


def _edits(words: str) -> Column:
    """The most edits between a line of these ``words`` and any near one, which may be longer and have more edits for that."""
    return F.greatest(F.lit(1), F.floor(F.size(words) / (WORDS_PER_EDIT - 1)).cast("int"))


def _least_sequences(words: str) -> Column:
    """The sequences of least hash, given the hashes of a line's ``words``: one more than the edits can change."""
    starts = F.sequence(F.lit(0), F.size(words) - SEQUENCE_WORDS)
    every = F.transform(starts, lambda i: F.shiftleft(F.xxhash64(*[F.get(words, i + n) for n in range(SEQUENCE_WORDS)]), PLACE_BITS) + i)
    return F.slice(F.sort_array(every), F.lit(1), SEQUENCE_WORDS * _edits(words) + 1)


def _apart(least: str) -> Column:
    """Those of the ``least`` sequences that overlap none before them, up to one more than there may be edits."""

    def add(apart: Column, sequence: Column) -> Column:
        full = F.size(apart) > F.col("edits")
        overlaps = F.exists(apart, lambda other: F.abs(other.bitwiseAND((1 << PLACE_BITS) - 1) - sequence.bitwiseAND((1 << PLACE_BITS) - 1)) < SEQUENCE_WORDS)
        return F.when(full | overlaps, apart).otherwise(F.array_append(apart, sequence))

    return F.aggregate(least, F.array().cast("array<bigint>"), add)


def _codes(line: str) -> Column:
    """A number for each word of a plain line. Two different words get the same one once in a million times."""
    return F.transform(F.split(line, " "), lambda word: F.pmod(F.xxhash64(word), F.lit(1 << 20)))


def _coded(codes: str) -> Column:
    """One character for each of the ``codes``, so that the edit distance of texts counts words."""
    return F.decode(F.unhex(F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c + (1 << 16)), 8, "0")), "")), "UTF-32")


def _mark(codes: str) -> Column:
    """64 bits, each of which tells if an odd number of the ``codes`` belongs to it. So one edit changes two of them at most."""
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), (c % 64).cast("int"))
    return F.aggregate(codes, F.lit(0).cast("long"), lambda mark, c: mark.bitwiseXOR(bit(c)))


def _bound(x: str, y: str) -> Column:
    """The most edits between near lines of ``x`` and ``y`` words."""
    return F.greatest(F.lit(1), F.floor(F.greatest(x, y) / WORDS_PER_EDIT).cast("int"))


def _near(lines: DataFrame, keys: DataFrame, partners: DataFrame) -> DataFrame:
    """(seq) of the ``keys`` (seq, size, mark, key) whose line is a near duplicate of an earlier one of the ``partners`` (partner, key)."""
    bound = _bound("size", "partner.size")
    alike = (F.abs(F.col("size") - F.col("partner.size")) <= bound) & (F.bit_count(F.col("mark").bitwiseXOR(F.col("partner.mark"))) <= 2 * bound)
    met = keys.join(partners, "key").where((F.col("partner.seq") < F.col("seq")) & alike)
    pairs = keep(met.select("seq", F.col("partner.seq").alias("partner"), bound.alias("bound")).distinct(), "line-pairs")
    texts = lines.select("seq", F.col("codes").alias("x"))
    both = texts.join(pairs, "seq").join(texts.select(F.col("seq").alias("partner"), F.col("x").alias("y")), "partner")
    return both.where(F.call_function("levenshtein", "x", "y", "bound") >= 0).select("seq").distinct()


def _shared_keys(lines: DataFrame) -> DataFrame:
    """(a, key) of the join keys that a line shares with a different one."""
    # Half of a line's hash will do from here on: a mix-up only adds a line to compare.
    keys = lines.where(F.size("pieces") > 0).groupBy("a", "b").agg(F.first("pieces").alias("pieces")).select("a", F.explode("pieces").alias("key"))
    same = Window.partitionBy("key").orderBy("a")
    return keys.select("a", "key", (F.lag("a").over(same).isNotNull() | F.lead("a").over(same).isNotNull()).alias("shared")).where("shared").drop("shared")


def near_repeats(docs: DataFrame, lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """(a, b) of the distinct lines for which an earlier line is a near duplicate."""
    shared = keep(_shared_keys(lines), "shared-keys")
    places = firsts.join(shared.select("a").distinct(), "a").select("a", "b", "first").orderBy("first").withColumn("seq", F.monotonically_increasing_id())
    places = places.groupBy(F.col("first.doc").alias("doc")).agg(F.collect_list(F.struct("first.line_no", "a", "b", "seq")).alias("wanted"))
    places = _sized(keep(places, "alike-lines"), "wanted")
    texts = docs.select(_doc().alias("doc"), "text").join(places, "doc").withColumn("lines", F.split("text", "\n"))
    # Lines are picked before the explode, which would copy the whole text to each. Naming "lines" twice keeps it split once.
    picked = F.transform("wanted", lambda w: F.struct(w.alias("w"), F.get("lines", w["line_no"]).alias("line")))
    alike = texts.select(F.explode(F.when(F.size("lines") > 0, picked)).alias("l")).select("l.w.a", "l.w.b", "l.w.seq", _plain("l.line").alias("line"))
    alike = alike.withColumn("words", _codes("line")).select("a", "b", "seq", _mark("words").alias("mark"), _coded("words").alias("codes"))
    alike = keep(alike.dropDuplicates(["seq"]), "alike-texts")
    keys = keep(shared.join(alike.select("a", "seq", F.length("codes").alias("size"), "mark"), "a").drop("a"), "line-keys")
    partners = keys.select("key", F.struct("seq", "size", "mark").alias("partner"))
    found = keep(_near(alike, keys, partners.groupBy("key").agg(F.min("partner").alias("partner"))), "near-lines")
    more = _near(alike, keys.join(found, "seq", "left_anti"), partners)
    return alike.join(found.unionByName(more), "seq", "left_semi").select("a", "b")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc, dropped): the numbers, from 0, of the lines that each document loses."""
    lines = keep(_lines(docs), "lines")
    firsts = lines.groupBy("a", "b").agg(F.min(_place()).alias("first"), F.count("*").alias("n"))
    firsts = keep(firsts, "distinct-lines")
    near = near_repeats(docs, lines, firsts).withColumn("near", F.lit(True))
    marked = keep(firsts.join(near, ["a", "b"], "left").where("n > 1 OR near"), "marked-lines")
    # There can't be more than 1 / COMMON_SHARE very common lines, so they go to every task.
    least = max(2, COMMON_SHARE * (firsts.agg(F.sum("n")).first()[0] or 0))
    common = F.broadcast(marked.where(F.col("n") >= least))
    places = lines.select("a", "b", "doc", "line_no")
    rare = places.join(common, ["a", "b"], "left_anti").join(marked.where(F.col("n") < least), ["a", "b"])
    later = places.join(common, ["a", "b"]).unionByName(rare).where(F.col("near") | (_place() > F.col("first")))
    return later.groupBy("doc").agg(F.collect_set("line_no").alias("dropped"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that repeat an earlier line, exactly or but for one word in ten.

    Earlier means a smaller doc_id, or a line further up in the same document; null
    doc_ids come last. A line stays if no earlier line is its near duplicate. Lines of
    fewer than LEAST_WORDS words only go if they repeat an earlier line exactly. Blank
    lines and null texts stay as they are. Every row stays, with
    all its columns; a text may become empty. Rows with the same doc_id and text are one
    document and keep the same lines.
    """
    rows = docs.select(docs["doc_id"], docs["text"])
    dropped = _sized(keep(repeated_lines(rows), "dropped-lines"), "dropped")
    names = docs.columns
    packed = docs.select(F.struct(*[docs[c] for c in names]).alias("row"), docs["doc_id"], docs["text"]).withColumn("doc", _doc())
    joined = packed.join(dropped, "doc", "left").withColumn("lines", F.when(F.isnotnull("dropped"), F.split("text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    left = F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n")
    joined = joined.withColumn("text", F.when(F.isnull("dropped"), F.col("text")).otherwise(left))
    return joined.select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in names])
