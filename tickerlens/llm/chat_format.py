"""Chat formatting by prefix-target expansion: one training example for each assistant turn.

An example holds all turns up to one reply in a chat template, and only that reply is
trainable. Control strings inside a text are escaped so that the template's own marks
stay unique, and can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"
BATCH_CHARS = 4 << 20


def escape(text: str) -> str:
    """One more backslash between every < and |, so that no <| is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn in the template, and where its text begins and ends there."""
    head = START + escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    body = escape(text)
    return f"{head}{body}{END}\n", len(head), len(head) + len(body)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """(role, text) of every turn of a formatted text."""
    at = 0
    while at < len(formatted):
        line, stop = formatted.index("\n", at), formatted.index(END, at)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(formatted[at + len(START) : line]))
        yield role, unescape(formatted[line + 1 : stop])
        at = stop + len(END) + 1


EXAMPLES = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("example", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("context_chars", T.LongType()),
        T.StructField("loss_start", T.LongType()),
        T.StructField("loss_end", T.LongType()),
    ]
)


def _in_batches(rows: Iterator[tuple], schema: T.StructType, types: list[pa.DataType], size) -> Iterator[pa.RecordBatch]:
    part, chars = [], 0
    for row in rows:
        part.append(row)
        chars += size(row)
        if chars > BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], schema.names)
            part, chars = [], 0
    if part:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], schema.names)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))


def _expand(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Examples of conversations whose turns come one after another."""
    current, example, told, context = object(), 0, 0, ""
    for conv_id, role, text in turns:
        if conv_id != current:
            if len(context) > told:
                yield current, example, context, len(context), None, None
            current, example, told, context = conv_id, 0, 0, ""
        turn, start, stop = format_turn(role or "", text or "")
        before, context = len(context), context + turn
        if role == TRAINED_ROLE:
            yield conv_id, example, context, before, before + start, before + stop
            example, told = example + 1, len(context)
    if len(context) > told:
        yield current, example, context, len(context), None, None


def reply_examples(conversations: DataFrame) -> DataFrame:
    """One row for each assistant turn: the formatted conversation up to it, trainable in that reply alone.

    ``text[loss_start:loss_end]`` is the (escaped) reply and ``context_chars`` the length of
    what comes before its turn. Turns after the last reply follow as a last row without a
    trainable part (loss_start and loss_end are null), so nothing of a conversation is lost.

    Turns are ordered by turn, then role and text; repeated rows are separate turns. A null
    role or text is empty. Rows without conv_id form one conversation. A task streams
    through its conversations and holds one at a time. As each example repeats its
    context, the output grows with the square of a conversation's length.
    """
    columns = [conversations[c] for c in ("conv_id", "turn", "role", "text")]
    turns = conversations.select(*columns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(_expand(_rows(batches)), EXAMPLES, types, lambda row: len(row[2]) + 50)

    return turns.select(F.col("conv_id").cast("long"), "role", "text").mapInArrow(expand, EXAMPLES)


DIGESTS = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("n_turns", T.LongType()),
        T.StructField("turns_sha256", T.StringType()),
        T.StructField("loss_chars", T.LongType()),
        T.StructField("loss_sha256", T.StringType()),
        T.StructField("formatted_chars", T.LongType()),
    ]
)


def _digest(examples: Iterator[tuple]) -> Iterator[tuple]:
    current, total = object(), None
    for conv_id, example, text, _, start, stop in examples:
        if example == 0:
            if total:
                yield (current, total[0], total[1].hexdigest(), total[2], total[3].hexdigest(), total[4])
            current, total, read = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0], 0
        for role, said in read_turns(text[read:]):
            total[0] += 1
            total[1].update(f"{role}\n{said}\n".encode())
        read = len(text)
        if start is not None:
            reply = unescape(text[start:stop])
            total[2] += len(reply)
            total[3].update(reply.encode())
        total[4] += len(text)
    if total:
        yield (current, total[0], total[1].hexdigest(), total[2], total[3].hexdigest(), total[4])


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What ``reply_examples`` wrote, read back from the formatted texts: one row for each conversation.

    ``turns_sha256`` covers role and text of every turn, ``loss_sha256`` the unescaped
    trainable texts in order. ``formatted_chars`` adds up all of a conversation's examples.
    Reads the examples as they come from ``reply_examples``, without another shuffle.
    """
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(_digest(_rows(batches)), DIGESTS, types, lambda row: 200)

    return examples.mapInArrow(digest, DIGESTS)
