"""Licence statements in texts: identifier tags and notice phrases.

One Aho-Corasick automaton finds every phrase and tag in a single pass over the
words of a text.  A tag is followed by a licence expression such as
``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``, which a
shunting-yard parser evaluates.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Further notices: phrase and label.
MORE_PHRASES = {
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "public domain": "public-domain",
    "all rights reserved": "reserved",
}
# How freely a text under the licence may be reused, from 0 to 1; a label takes
# the value of its longest prefix listed here.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 1.0, "isc": 1.0, "bsd": 1.0, "zlib": 1.0,
    "apache": 1.0, "cc-by": 0.9, "mpl": 0.7, "epl": 0.7, "cc-by-sa": 0.6, "lgpl": 0.6, "gpl": 0.4,
    "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2, "reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.1
WITH_BONUS = 0.1  # an exception only ever grants more

RESERVED = "all rights reserved"
TAG = "spdx license identifier"
TAG_LINE = re.compile(r"spdx-license-identifier\s*:([^\n]*)")
EXPRESSION = re.compile(r"[()]|[a-z0-9](?:[a-z0-9.+-]*[a-z0-9+-])?")  # a full stop at the end is no part of a name
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double")


def freedom(label: str) -> float:
    known = [k for k in FREEDOM if label == k or label.startswith(k + "-")]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN_FREEDOM


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Labels and freedom of a lower-case licence expression; None if malformed.

    A choice is as free as its freest side, a sum as its strictest.  Text after
    the expression, such as the end of a comment, is ignored.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        how = waiting.pop()
        (right, free_right), (left, free_left) = values.pop(), values.pop()
        if how == "with":
            values.append((left, min(1.0, free_left + WITH_BONUS)))
        else:
            values.append((left | right, (max if how == "or" else min)(free_left, free_right)))

    operand_next = True
    for token in EXPRESSION.findall(expression):
        if operand_next and token == "(":
            waiting.append(token)
        elif operand_next and token != ")" and token not in PRECEDENCE:
            values.append(({token}, freedom(token)))
            operand_next = False
        elif not operand_next and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not operand_next and token in PRECEDENCE:
            while waiting and PRECEDENCE.get(waiting[-1], 0) >= PRECEDENCE[token]:
                apply()
            waiting.append(token)
            operand_next = True
        elif operand_next:
            return None
        else:
            break
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """The values of ``RESULT`` for one text."""
    lowered = (text or "").encode().lower()  # ASCII letters only
    found = WORD.findall(lowered)
    joined = f" {b' '.join(found).decode()} "
    starts, base, labels, frees, tagged = [], set(), set(), [], False
    word, seen = -1, 0  # words before the space at the end of a match, counted as matches come
    for end, phrase in automaton.iter(joined):
        word += joined.count(" ", seen, end + 1)
        seen = end + 1
        if phrase == TAG:
            tagged = True
            continue
        label = BASE_PHRASES.get(phrase)
        if label:
            starts.append(word - len(phrase.split()))
            base.add(label)
        labels.add(label or MORE_PHRASES[phrase])
        if phrase != RESERVED:
            frees.append(freedom(label or MORE_PHRASES[phrase]))
    for line in TAG_LINE.findall(lowered.decode()) if tagged else ():
        if value := evaluate(line):
            labels |= value[0]
            frees.append(value[1])
    # "All rights reserved" also stands in notices that go on to grant rights.
    return (len(found), len(starts), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), min(frees, default=0.0))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` and with a struct ``license`` of what each text says.

    ``n_base`` counts the places of the base phrases, and ``first_word`` and
    ``last_word`` are where the first and the last begin.  ``score`` tells how
    freely the text may be reused under everything it states: 1 without
    conditions, 0 if nothing is granted or stated.  Null and empty texts state
    nothing.  A tag whose expression can't be read adds no label.
    """
    @F.pandas_udf(RESULT)
    def of(texts: pd.Series) -> pd.DataFrame:
        automaton = _automaton()
        rows = pd.DataFrame([scan(t, automaton) for t in texts], columns=[
            c.split()[0] for c in RESULT.split(", ")])
        return rows.astype({"first_word": "Int64", "last_word": "Int64"})

    return docs.select(*[c for c in docs.columns if c != text], of(F.col(text)).alias("license"))
