"""Find passages of benchmark items in training text with a positional index.

The index consists of segments.  Each covers some documents and lists, for every
term in them, the positions where it stands.  Segments are built where the
documents are read and are searched where they are stored, so no term's postings
ever meet in one place, however common it is.

A phrase is looked up from its rarest term in the segment: its positions, moved
back by the term's offset in the phrase, are the possible starts, and the lists
of the other terms, rarest first, cut them down.  With some slack each term may
stand a few words off its place, which gives proximity matches.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tarmac.session import work_dir
from tarmac.sinks.storage import materialize

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 10
SEGMENT_CHARS = 8_000_000
BLOCK_CHARS = 8_000_000    # benchmark text sent to the executors at a time
WINDOWS_AT_ONCE = 100_000
ROW_GROUP_BYTES = 16 << 20

SEGMENT = "segment string, docs binary, terms binary, ends binary, positions binary"
MATCHES = ("n_words long, spans array<struct<start:long,stop:long>>, items array<string>, "
           "near_items array<string>")


def words(text: str | None) -> list[bytes]:
    """The words of a text, with ASCII letters in lower case."""
    return WORD.findall((text or "").encode().lower())


class Postings(NamedTuple):
    """``terms`` are sorted hashes; ``positions`` of term ``i`` end before ``ends[i]``.

    ``docs`` holds where each document's words start, and where the last one's end.
    """

    docs: np.ndarray
    terms: np.ndarray
    ends: np.ndarray
    positions: np.ndarray


def post(texts: list[str | None]) -> Postings:
    """Index the words of some documents, numbered through from the first to the last."""
    found = [words(t) for t in texts]
    docs = np.cumsum([0, *map(len, found)], dtype=np.int64)
    coded = pa.array([w for doc in found for w in doc], pa.binary()).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], dtype=np.uint64)
    order = np.argsort(hashes)
    rank = np.empty(len(order), dtype=np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    codes = rank[coded.indices.to_numpy()]
    return Postings(docs, hashes[order], np.cumsum(np.bincount(codes, minlength=len(order)), dtype=np.int64),
                    np.argsort(codes, kind="stable").astype(np.int32))


def build_index(spark: SparkSession, docs: DataFrame, text: str = "text") -> DataFrame:
    """Write the index of ``docs`` to the shared folder and return it.

    Besides the postings each segment carries, under ``rows``, the other columns
    of its documents in order.
    """
    kept = [c for c in docs.columns if c != text]
    item = StructType([docs.schema[c] for c in kept])
    schema = StructType(StructType.fromDDL(SEGMENT).fields)
    schema.add("rows", ArrayType(item))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(
                zero_copy_only=False).astype(np.int64) + 1)
            cuts = np.flatnonzero(np.diff(sizes // SEGMENT_CHARS, prepend=0)) if len(sizes) else []
            for low, high in zip([0, *cuts], [*cuts, len(table)]):
                if low == high:
                    continue
                part = table.slice(low, high - low)
                made = post(part.column("text").to_pylist())
                row = part.column("row").combine_chunks()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{task}-{number}"]), *(pa.array([a.tobytes()], pa.binary()) for a in made),
                     pa.ListArray.from_arrays(pa.array([0, len(row)], pa.int32()), row)],
                    [f.name for f in schema])
                number += 1

    path = work_dir(spark, "postings")
    (docs.select(F.col(text).alias("text"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
     .mapInArrow(index, schema).write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path))
    return spark.read.schema(schema).parquet(path)


def phrases(hashes: np.ndarray, ends: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Windows of the items, some at a time: hashes (one row each) and the items' numbers.

    ``hashes`` are the words of all items in a row; those of item ``i`` end before ``ends[i]``.
    """
    sizes = np.diff(ends, prepend=0)
    lengths = np.minimum(sizes, window)
    for length in np.unique(lengths[lengths > 0]):
        items = np.flatnonzero(lengths == length)
        count = sizes[items] - length + 1
        owners = np.repeat(items, count)
        starts = np.arange(len(owners)) + np.repeat(ends[items] - sizes[items] - np.cumsum(count) + count, count)
        for low in range(0, len(owners), WINDOWS_AT_ONCE):
            some = slice(low, low + WINDOWS_AT_ONCE)
            yield hashes[starts[some, None] + np.arange(length)], owners[some]


def find(index: Postings, windows: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``windows`` and start positions of their matches."""
    nothing = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    if not len(index.terms):
        return nothing
    term = np.minimum(np.searchsorted(index.terms, windows), len(index.terms) - 1)
    present = np.flatnonzero((index.terms[term] == windows).all(axis=1))
    if not len(present):
        return nothing
    term = term[present].astype(np.int64)
    counts = np.diff(index.ends, prepend=0)
    by_rarity = np.argsort(counts[term], axis=1, kind="stable")
    total = int(index.docs[-1])
    reach = total + 2 * (slack + windows.shape[1]) + 1
    listed = np.repeat(np.arange(len(counts)), counts) * reach + index.positions  # sorted
    rows = np.arange(len(term))
    rarest = term[rows, by_rarity[:, 0]]
    size = counts[rarest]
    window = np.repeat(rows, size)
    nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    start = index.positions[np.repeat(index.ends[rarest] - size, size) + nth] - np.repeat(by_rarity[:, 0], size)
    for k in range(1, windows.shape[1]):
        offset = by_rarity[window, k]
        wanted = term[window, offset] * reach + start + offset
        at = np.searchsorted(listed, wanted - slack)
        near = (at < len(listed)) & (listed[np.minimum(at, len(listed) - 1)] <= wanted + slack)
        window, start = window[near], start[near]
    doc = np.searchsorted(index.docs, np.maximum(start, 0), side="right") - 1
    inside = (start >= 0) & (start + windows.shape[1] <= index.docs[np.minimum(doc + 1, len(index.docs) - 1)])
    return present[window[inside]], start[inside]


def _search(index: DataFrame, items: list[tuple[str, str | None]], window: int, slack: int) -> DataFrame:
    """Matches of a block of items: one row per document, with its ``segment`` and ``nth`` there."""
    said = [[xxhash.xxh64_intdigest(w) for w in words(text)] for _, text in items]
    hashes = np.array([h for item in said for h in item], dtype=np.uint64)
    stops = np.cumsum([len(item) for item in said], dtype=np.int64)
    names = np.array([name for name, _ in items], dtype=object)
    item = index.schema["rows"].dataType.elementType
    schema = StructType([*StructType.fromDDL("segment string, nth int").fields, StructField("row", item),
                         *StructType.fromDDL(MATCHES).fields])

    def named(docs: np.ndarray, owners: np.ndarray, count: int) -> list[list[str]]:
        out: list[list[str]] = [[] for _ in range(count)]
        for doc, owner in np.unique(np.stack([docs, owners], axis=1), axis=0) if len(docs) else ():
            out[doc].append(names[owner])
        return out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                docs, terms, ends, positions = (
                    np.frombuffer(batch.column(c)[i].as_buffer(), dtype=t) for c, t in
                    (("docs", np.int64), ("terms", np.uint64), ("ends", np.int64), ("positions", np.int32)))
                segment = Postings(docs, terms, ends, positions)
                count = len(docs) - 1
                edges = np.zeros(docs[-1] + 1, dtype=np.int64)
                exact, near = ([], []), ([], [])
                for windows, owners in phrases(hashes, stops, window):
                    for distance, (in_docs, of_items) in ((0, exact), (slack, near)):
                        rows, starts = find(segment, windows, distance)
                        in_docs.append(np.searchsorted(docs, starts, side="right") - 1)
                        of_items.append(owners[rows])
                        if distance == 0:
                            np.add.at(edges, starts, 1)
                            np.add.at(edges, starts + windows.shape[1], -1)
                        if slack == 0:
                            break
                # A span that ends where a document ends leaves a gap to one
                # that starts there, so spans are cut at document borders.
                hit = np.cumsum(edges[:-1]) > 0
                change = np.diff(hit.astype(np.int8), prepend=0, append=0) != 0
                if docs[-1]:
                    border = docs[(docs > 0) & (docs < docs[-1])]
                    cut = np.unique(border[hit[border] & hit[border - 1]])
                else:
                    cut = np.empty(0, dtype=np.int64)
                bounds = np.sort(np.concatenate([np.flatnonzero(change), cut, cut]))
                spans: list[list[dict]] = [[] for _ in range(count)]
                for start, stop in bounds.reshape(-1, 2).tolist():
                    doc = int(np.searchsorted(docs, start, side="right")) - 1
                    spans[doc].append({"start": start - int(docs[doc]), "stop": stop - int(docs[doc])})
                found = [named(np.concatenate(d), np.concatenate(o), count) if d else [[]] * count
                         for d, o in (exact, near if slack else exact)]
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column("segment")[i].as_py()] * count), pa.array(range(count), pa.int32()),
                    batch.column("rows")[i].values, pa.array(np.diff(docs)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                    pa.array(found[0], pa.list_(pa.string())), pa.array(found[1], pa.list_(pa.string())),
                ], [f.name for f in schema])

    return index.mapInArrow(search, schema)


def find_items(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 2) -> DataFrame:
    """The documents of ``index`` with the passages of ``items`` (``item_id, text``) in them.

    A document's columns are followed by ``n_words``, the hit ``spans`` of words,
    the ``items`` with an exact match of ``window`` consecutive words (all words
    for shorter items), and the ``near_items`` whose windows match with each word
    at most ``slack`` places off.  Both lists hold distinct ids as strings, sorted.

    Null and empty texts have no words: such documents hit nothing, and such items
    are never found.  Items without an id share an empty one.  The items are
    searched in blocks of bounded size, each against all documents.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_CHARS + 1

    def matched(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        return _search(index, [tuple(r) for r in sorted(rows, key=str)], window, slack)

    matches = matched(0)
    if blocks > 1:
        # Stored one by one, so that the executors hold a single block; only the first lists all documents.
        matches = materialize(index.sparkSession, matches, "matches")
        for block in range(1, blocks):
            more = matched(block).where((F.size("spans") > 0) | (F.size("near_items") > 0))
            matches = matches.unionByName(materialize(index.sparkSession, more, "matches"))
        gather = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")]
        matches = matches.groupBy("segment", "nth").agg(
            F.first("row").alias("row"), F.first("n_words").alias("n_words"), *gather)
    return matches.select("row.*", "n_words", F.array_sort("spans").alias("spans"), *[
        F.array_sort(F.array_distinct(c)).alias(c) for c in ("items", "near_items")])


def words_hit(spans: str = "spans"):
    """Number of words inside any of the sorted, possibly overlapping spans."""
    return F.aggregate(
        spans, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["stop"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("n"),
            F.greatest(a["end"], s["stop"]).alias("end")), lambda a: a["n"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that hold a passage of an item.

    Rows are told apart by ``doc_id``; those without one stay.
    """
    index = build_index(spark, docs.select("doc_id", "text"))
    gone = materialize(spark, find_items(index, items, slack=0).where(F.size("spans") > 0).select(
        "doc_id").distinct(), "contaminated")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
