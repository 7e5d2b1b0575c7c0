"""Text normalisation and whole-word matching, all as built-in Spark expressions."""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters collapsed by normalise_text: space, tab,
# line feed, vertical tab, form feed and carriage return. A no-break space is kept.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# A character that may sit next to a whole-word match: anything that is not a
# letter, digit or underscore.
WORD_CHAR = "[\\p{L}\\p{N}_]"
WORDS_PER_PATTERN = 1000


def normalize_ticker(c: Column | str) -> Column:
    """Upper-case, then trim surrounding spaces."""
    return F.trim(F.upper(_col(c)))


def normalize_text(c: Column | str) -> Column:
    """Collapse each run of white space to one space, then trim spaces."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN, " "))


def headline_key(c: Column | str) -> Column:
    """Lower-cased, white space collapsed and trimmed: the key of a repeated story."""
    return normalize_text(F.lower(_col(c)))


def sentiment_text(headline: Column | str, summary: Column | str) -> Column:
    """Model input: headline, '. ', summary, a null part read as empty, trimmed."""
    return F.trim(F.concat_ws(". ", F.coalesce(_col(headline), F.lit("")), F.coalesce(_col(summary), F.lit(""))))


def escape_literal(term: str) -> str:
    """Escape a literal for a Java regular expression."""
    out = []
    for ch in term:
        if ch.isalnum() or ch == "_" or ord(ch) > 127 and not ch.isspace():
            out.append(ch)
        else:
            out.append("\\" + ch)
    return "".join(out)


def words_of(text: Column) -> Column:
    """All words of ``text`` in order: its longest runs of letters, digits and underscores."""
    return F.regexp_extract_all(text, F.lit(f"{WORD_CHAR}++"), F.lit(0))


def count_whole_words(text: Column, terms: Iterable[str], words: Column | None = None) -> Column:
    """Number of whole-word occurrences of all terms in ``text`` (0 for no terms).

    Occurrences of different terms may overlap and each counts. Single words are looked up
    among the words of the text, which ``words`` holds if the caller has them already. Other
    terms are counted by the places where they begin, with empty matches. Two of them begin at
    the same place only if one begins with the other, so the rest can share patterns.
    """
    unique = sorted({t for t in terms if t})
    single = [t for t in unique if re.fullmatch(r"\w+", t)]
    phrases = set(unique) - set(single)
    layers: dict[int, list[str]] = {}  # by the number of other phrases that a phrase begins with
    for t in sorted(phrases):
        layers.setdefault(sum(t[:i] in phrases for i in range(1, len(t))), []).append(escape_literal(t))
    patterns = []
    for layer in layers.values():
        parts = ["|".join(layer[i : i + WORDS_PER_PATTERN]) for i in range(0, len(layer), WORDS_PER_PATTERN)]
        patterns += [f"(?<!{WORD_CHAR})(?=(?:{part})(?!{WORD_CHAR}))" for part in parts]
    counts = [F.regexp_count(text, F.lit(p)) for p in patterns]
    if single:
        found = F.filter(words_of(text) if words is None else words, lambda word: word.isin(single))
        counts.append(F.array_size(found))
    return functools.reduce(operator.add, counts, F.lit(0).cast("int"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
