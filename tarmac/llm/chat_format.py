"""Conversations as training examples by prefix-target expansion.

Every assistant turn becomes an example of its own: all earlier turns are the
context, and only that reply is trainable.  Turns are marked by control strings.
The same strings inside a text are escaped by a backslash, and so are those of
other common templates, so that no text can pose as a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

TURN, END = "<|turn|>", "<|end|>\n"
# What may follow "<" or "[" in a control string: <|...|>, <s>, </s>, [INST], <<SYS>>.
_REST = r"(?=\||/?s>|/?INST\]|</?SYS>>)"
_CONTROL = re.compile(r"([<\[])(\\*)" + _REST)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _REST)
BATCH_CHARS = 8_000_000

EXAMPLE = "example int, n_turns long, whole boolean, text string, loss_start long, loss_end long"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def format_turn(role: str | None, text: str | None) -> tuple[str, str]:
    """The part of a formatted turn before its text, and the escaped text."""
    name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
    return f"{TURN}{name}\n", escape(text or "")


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation, as they were before."""
    turns = []
    for part in formatted.split(TURN)[1:]:
        name, _, text = part.removesuffix(END).partition("\n")
        name = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(name))
        turns.append((name, unescape(text)))
    return turns


def expand_examples(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per trainable reply, with the whole conversation up to it as ``text``.

    Input: ``conv_id, turn, role, text``; other columns are ignored.  Output:
    ``conv_id, example`` (from 0), ``n_turns`` in the text, ``whole`` if the text
    holds the entire conversation, and the code points ``loss_start`` to
    ``loss_end`` that are trainable.  Turns after the last reply, or all turns
    of a conversation without one, come as a last row whose loss is empty.

    Turns are ordered by ``turn``, then role and text; repeated rows stay
    repeated turns.  A null role or text is empty, and rows with a null
    ``conv_id`` form one conversation.  A task holds one conversation at a time.
    """
    schema = StructType([StructField("conv_id", conversations.schema["conv_id"].dataType)]
                        + StructType.fromDDL(EXAMPLE).fields)
    names = [f.name for f in schema]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        waiting = 0
        conv, context, examples, turns, reported = None, "", 0, 0, True
        kind = None

        def batch() -> pa.RecordBatch:
            columns = zip(*out)
            made = pa.RecordBatch.from_arrays([
                pa.array(column, type=t) for column, t in zip(columns, (
                    kind, pa.int32(), pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.int64()))], names)
            out.clear()
            return made

        def finish() -> None:
            """Mark the last example as whole, or add the turns that follow it."""
            nonlocal waiting
            if not turns:
                return
            if reported:
                out[-1] = (*out[-1][:3], True, *out[-1][4:])
            else:
                out.append((conv, examples, turns, True, context, len(context), len(context)))
                waiting += len(context)

        for rows in batches:
            kind = rows.schema.field("conv_id").type
            for row in rows.to_pylist():
                if row["conv_id"] != conv or not turns:
                    finish()
                    if waiting > BATCH_CHARS:
                        yield batch()
                        waiting = 0
                    conv, context, examples, turns = row["conv_id"], "", 0, 0
                elif waiting > BATCH_CHARS and len(out) > 1:
                    last = out.pop()  # may still turn out to be whole
                    yield batch()
                    out.append(last)
                    waiting = len(last[4])
                head, text = format_turn(row["role"], row["text"])
                start = len(context) + len(head)
                context += head + text + END
                turns += 1
                reported = row["role"] == trained_role
                if reported:
                    out.append((conv, examples, turns, False, context, start, start + len(text)))
                    examples += 1
                    waiting += len(context)
        finish()
        if out:
            yield batch()

    return (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(expand, schema))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted examples.

    ``turns_sha256`` covers role and text of all turns, each followed by a line
    break, ``loss_sha256`` the trainable text of all examples in order.
    """
    @F.pandas_udf("n long, sha string")
    def turns(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            read = read_turns(text) if text is not None else []
            whole = "".join(f"{role}\n{said}\n" for role, said in read)
            rows.append((len(read), hashlib.sha256(whole.encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n", "sha"])

    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(unescape)

    loss = F.expr("substring(text, cast(loss_start + 1 as int), cast(loss_end - loss_start as int))")
    read = examples.select(
        "conv_id", "example", F.char_length("text").alias("chars"), plain(loss).alias("loss"), "whole",
        turns(F.when(F.col("whole"), F.col("text"))).alias("turns"))
    losses = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "loss"))),
                                      lambda x: x["loss"]), "")
    return (read.groupBy("conv_id").agg(
        F.max(F.when(F.col("whole"), F.col("turns"))).alias("turns"), losses.alias("loss"),
        F.sum("chars").alias("formatted_chars"))
        .select("conv_id", F.col("turns.n").alias("n_turns"), F.col("turns.sha").alias("turns_sha256"),
                F.char_length("loss").cast("long").alias("loss_chars"),
                F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
