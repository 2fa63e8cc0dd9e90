"""Rearrange texts so that a model learns to fill in a missing middle.

A text is cut in two places, and its middle goes to the end behind marks.  Cuts
are chosen in characters but made in UTF-8 bytes.  To convert between the two, an
index records only the exceptions: where each character of several bytes starts
and how many bytes it has beyond one.  Between exceptions, places in characters
and bytes differ by a constant, so one binary search converts a cut, and a plain
ASCII text needs no index at all.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CUTS = "n long, prefix_chars long, middle_chars long, output string"


class Exceptions(NamedTuple):
    """The characters of several bytes in some UTF-8 text.

    ``starts`` holds their first bytes' positions; ``excess[i]`` is the number of
    bytes beyond one a character in the first ``i`` of them.
    """

    starts: np.ndarray
    excess: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> Exceptions:
        starts = np.flatnonzero(data >= 0xC0)
        first = data[starts]
        more = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        return cls(starts, np.concatenate([[0], np.cumsum(more)]))

    def to_chars(self, places: np.ndarray) -> np.ndarray:
        """Byte positions at which characters start, counted in characters."""
        return places - self.excess[np.searchsorted(self.starts, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Positions counted in characters, as byte positions."""
        return places + self.excess[np.searchsorted(self.starts - self.excess[:-1], places)]


def _rearranged(text: memoryview, form: str, first: int, second: int) -> bytes:
    if form == "plain":
        return bytes(text)
    prefix = PREFIX.encode(), text[:first]
    suffix = SUFFIX.encode(), text[second:]
    parts = (*suffix, *prefix) if form == "spm" else (*prefix, *suffix)
    return b"".join((*parts, MIDDLE.encode(), text[first:second]))


def cut_texts(texts: pa.Array, forms: pa.Array, draws_a: pa.Array, draws_b: pa.Array) -> pa.Array:
    """Cut each text at two drawn places and arrange it by its form.

    One index serves all texts of the batch, which lie end to end in memory.
    """
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = data if data is not None else pa.py_buffer(b"")
    index = Exceptions.of(np.frombuffer(raw, dtype=np.uint8))
    begins = index.to_chars(edges)
    sizes = np.diff(begins)
    cuts = np.sort([draws.to_numpy(zero_copy_only=False) % (sizes + 1) for draws in (draws_a, draws_b)], axis=0)
    first, second = index.to_bytes(begins[:-1] + cuts)
    view = memoryview(raw)
    out = [_rearranged(view[start:stop], form, a - start, b - start) for start, stop, form, a, b in zip(
        edges[:-1].tolist(), edges[1:].tolist(), forms.to_pylist(), first.tolist(), second.tolist())]
    plain = np.array(forms.to_pylist(), dtype=object) == "plain"
    return pa.StructArray.from_arrays([
        pa.array(sizes), pa.array(cuts[0], mask=plain), pa.array(cuts[1] - cuts[0], mask=plain),
        pa.array(out, pa.binary()).cast(pa.string())], ["n", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   rearranged: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs`` with a struct ``middle``: ``form, n, prefix_chars, middle_chars, output``.

    Of the texts, ``rearranged`` percent are cut.  ``suffix_first`` percent of
    those take the form ``spm`` (suffix, prefix, middle), the others ``psm``.  The
    draws follow from ``seed`` and the row's ``key`` alone, so that reruns agree.

    Texts that are null, empty or hold one of the marks stay ``plain``: ``output``
    is the text (empty for null) and the lengths of the parts are null.  ``n``
    counts characters.  Equal rows give equal results; rows without a key draw
    like those with an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    body = F.coalesce(F.col(text), F.lit(""))
    marked = F.contains(body, F.lit(PREFIX)) | F.contains(body, F.lit(SUFFIX)) | F.contains(body, F.lit(MIDDLE))
    form = (F.when((body == "") | marked | (draws[2] % 100 >= rearranged), "plain")
            .when(draws[3] % 100 < suffix_first, "spm").otherwise("psm"))
    cut = F.arrow_udf(cut_texts, CUTS)(body, form, draws[0], draws[1])
    return docs.select("*", form.alias("_form"), cut.alias("_cut")).select(
        *[F.col(f"`{c}`") for c in docs.columns], F.struct(F.col("_form").alias("form"), "_cut.*").alias("middle"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "<[PSM]>", -1)  # the first part, before the first mark, is empty
    return (F.when(form == "psm", F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2)))
            .when(form == "spm", F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1)))
            .otherwise(output))
