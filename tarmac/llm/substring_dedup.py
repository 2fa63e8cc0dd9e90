"""Remove passages that an earlier document already has, word for word.

Comparing every document with an index of every other would take quadratic work.
So texts are cut into short overlapping passages, and each goes to the one shard
where equal text must go as well: the passage's windows share an anchor, the group
of ``GRAM`` words in them that ranks first by hash, and the anchor names the shard.
Groups of words that are very frequent rank last, so that no anchor attracts a large
part of the corpus.  Passages whose anchor stands in one document only are unique
and go nowhere.  Equal passages are indexed and searched once.

Each shard has an FM-index of its passages.  They are streamed through it for their
matching statistics: how many words before each place also stand elsewhere.  Where
that reaches the window, the suffixes found tell the first document with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac.llm.fm_index import FMIndex
from tarmac.llm.scratch import shuffles_freed
from tarmac.session import work_dir
from tarmac.sinks.storage import materialize, remove_own

GRAM = 5
BUCKETS = 1 << 16
FREQUENT = 1 / 4096        # share of all word groups from which a bucket of them ranks last
SHARD_WORDS = 1 << 20
BATCH_BYTES = 8_000_000    # text that a task works on at a time

FACTOR = 0x9E3779B97F4A7C15  # odd, so that multiplying loses nothing
INVERSE = pow(FACTOR, -1, 1 << 64)
PASSAGE = "start int, size int, anchor long, print long"


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts' words, end to end, and where each text's words end."""
    found = [(t or "").encode().split() for t in texts]  # splits at ASCII white space only
    coded = pa.array([w for words in found for w in words], pa.binary()).dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in coded.dictionary.to_pylist()], dtype=np.uint64)
    words = hashes[coded.indices.to_numpy()] if len(hashes) else hashes
    return words, np.cumsum([len(f) for f in found], dtype=np.int64)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(FACTOR)
    return h ^ (h >> np.uint64(29))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def group_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` words from each place on, as far as they reach."""
    count = max(0, len(words) - GRAM + 1)
    total = np.zeros(count, dtype=np.uint64)
    for i in range(GRAM):
        total = total * np.uint64(FACTOR) + words[i:i + count]
    return _mixed(total)


def _bucket(groups: np.ndarray) -> np.ndarray:
    return (groups % np.uint64(BUCKETS)).astype(np.int64)


def _anchors(groups: np.ndarray, frequent: np.ndarray, window: int) -> np.ndarray:
    """The first-ranking word group of the window at each place."""
    rank = (groups >> np.uint64(1)) | (frequent[_bucket(groups)].astype(np.uint64) << np.uint64(63))
    spread = window - GRAM + 1
    covered = 1
    while covered < spread:
        step = min(covered, spread - covered)
        rank = np.minimum(rank[:-step], rank[step:])
        covered += step
    return rank


def cut_passages(words: np.ndarray, ends: np.ndarray, frequent: np.ndarray, window: int) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: ``text``, ``start``, ``size`` (both in words), ``anchor, print``."""
    if len(words) < window:
        return {c: np.empty(0, dtype=np.int64) for c in ("text", "start", "size", "anchor", "print")}
    text = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    place = np.arange(len(words)) - (ends - np.diff(ends, prepend=0))[text]
    anchor = _anchors(group_hashes(words), frequent, window)
    inside = text[:len(anchor)] == text[window - 1:]  # the window doesn't run into the next text
    new = np.ones(len(anchor), dtype=bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:len(anchor)] != text[:len(anchor) - 1])
    begin = np.flatnonzero(new & inside)
    run = np.cumsum(new) - 1
    size = np.bincount(run[inside], minlength=run[-1] + 1)[run[begin]] + window - 1
    # A polynomial over the words' hashes tells passages with one anchor apart.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(FACTOR, len(words)), dtype=np.uint64)])
    prints = (total[begin + size] - total[begin]) * _powers(INVERSE, len(words))[begin]
    prints = _mixed(prints + size.astype(np.uint64))
    return {"text": text[begin], "start": place[begin], "size": size, "anchor": anchor[begin].view(np.int64),
            "print": prints.view(np.int64)}


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with a bounded amount of text, or a single longer text."""
    if not batch.num_rows:
        return
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(
        zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=0)).tolist()
    for low, high in zip([0, *cuts], [*cuts, batch.num_rows]):
        if high > low:
            yield batch.slice(low, high - low)


def frequent_buckets(docs: DataFrame) -> np.ndarray:
    """Which of the ``BUCKETS`` hold frequent word groups.

    Each task reports only the buckets that are frequent in its own texts: one that
    is frequent overall must be so in some of them.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in _pieces(batch):
                groups = group_hashes(word_hashes(part.column("text").to_pylist())[0])
                counts += np.bincount(_bucket(groups), minlength=BUCKETS)
        high = np.flatnonzero(counts > counts.sum() * FREQUENT / 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(high, -1)), pa.array(np.append(counts[high], counts.sum()))],
                                         ["bucket", "n"])

    sums = {r.bucket: r.n for r in docs.select("text").mapInArrow(tally, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).collect()}  # BUCKETS rows at most
    total = sums.pop(-1, 0)
    frequent = np.zeros(BUCKETS, dtype=bool)
    frequent[[b for b, n in sums.items() if n > total * FREQUENT]] = True
    return frequent


def _all_passages(docs: DataFrame, frequent: np.ndarray, window: int) -> DataFrame:
    """The passages of ``docs`` (``doc, copy, text``), one row each."""
    schema = StructType([docs.schema["doc"], docs.schema["copy"], *StructType.fromDDL(PASSAGE).fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _pieces(batch):
                found = cut_passages(*word_hashes(part.column("text").to_pylist()), frequent, window)
                text = pa.array(found["text"])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(text), part.column("copy").take(text),
                     pa.array(found["start"].astype(np.int32)), pa.array(found["size"].astype(np.int32)),
                     pa.array(found["anchor"]), pa.array(found["print"])], schema.names)

    return docs.mapInArrow(cut, schema)


def _with_words(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The passages ``wanted`` (``doc, copy, start, size, anchor, print, holder``) with their words' hashes."""
    lists = wanted.groupBy("doc", "copy").agg(
        F.collect_list(F.struct("start", "size", "anchor", "print", "holder")).alias("cuts"))
    schema = StructType([wanted.schema["holder"], *StructType.fromDDL("anchor long, print long, words binary").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _pieces(batch):
                words, ends = word_hashes(part.column("text").to_pylist())
                cuts = part.column("cuts")
                text = pc.list_parent_indices(cuts).to_numpy()
                start, size, anchor, prints, holder = cuts.flatten().flatten()
                first = (ends - np.diff(ends, prepend=0))[text] + start.to_numpy()
                pieces = [words[a:a + n].tobytes() for a, n in zip(first.tolist(), size.to_pylist())]
                yield pa.RecordBatch.from_arrays([holder, anchor, prints, pa.array(pieces, pa.binary())], schema.names)

    return docs.join(lists, ["doc", "copy"]).select("text", "cuts").mapInArrow(cut, schema)


def search_shard(passages: pa.Table, window: int) -> pa.Table:
    """For each passage the runs of its windows with the first document that has them.

    ``starts`` and ``stops`` count words from the start of the passage; ``firsts``
    holds the documents.
    """
    lengths = pc.binary_length(passages.column("words")).to_numpy() // 8
    words = np.frombuffer(b"".join(passages.column("words").to_pylist()), dtype=np.uint64)
    # Passages are numbered words with a 0 before each, which no pattern contains.
    symbols = np.insert(np.unique(words, return_inverse=True)[1] + 1, np.cumsum(lengths) - lengths, 0)
    begin = np.cumsum(lengths + 1) - lengths
    docs = passages.column("holder").combine_chunks()
    by_age = pc.array_sort_indices(docs).to_numpy()
    age = np.empty(len(docs), dtype=np.int64)  # equal documents may differ in age, as only their order counts
    age[by_age] = np.arange(len(docs))

    index = FMIndex(symbols, window)
    count = lengths - window + 1
    owner = np.repeat(np.arange(len(lengths)), count)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    found, low, high = index.match(symbols, begin[owner] + nth + window, window)
    first = age[owner]
    repeated = np.flatnonzero(found == window)
    if len(repeated):
        ages = np.append(age[np.searchsorted(begin - 1, index.order, side="right") - 1], len(docs))
        ranges, at = np.unique(np.stack([low[repeated], high[repeated]], axis=1), axis=0, return_inverse=True)
        first[repeated] = np.minimum.reduceat(ages, ranges.ravel())[::2][at.ravel()]

    new = np.ones(len(first), dtype=bool)
    new[1:] = (first[1:] != first[:-1]) | (owner[1:] != owner[:-1])
    runs = np.flatnonzero(new)
    stop = nth[np.append(runs[1:], len(first)) - 1] + window
    edges = pa.array(np.searchsorted(owner[runs], np.arange(len(lengths) + 1)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(edges, v) for v in (
        pa.array(nth[runs].astype(np.int32)), pa.array(stop.astype(np.int32)), docs.take(pa.array(by_age[first[runs]])))]
    return pa.Table.from_arrays([passages.column("anchor"), passages.column("print"), *lists],
                                ["anchor", "print", "starts", "stops", "firsts"])


def repeated_passages(spark: SparkSession, docs: DataFrame, window: int, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Ranges of words that an earlier document has too, per document that has any.

    Columns ``doc, copy, spans``: ``copy`` is the text's XXH64, which tells texts
    under one key apart, and ``spans`` holds sorted structs ``start, stop``, which
    may overlap.  Documents are ordered by ``key``.  Rows without one neither lose
    words nor count as earlier, and nor do equal keys for each other.
    """
    if window < GRAM:
        raise ValueError(f"window must be {GRAM} words or more")
    docs = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("doc"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    with shuffles_freed(spark):
        path = work_dir(spark, "passages")
        _all_passages(docs, frequent_buckets(docs), window).write.parquet(path)
        passages = spark.read.parquet(path)
        shared = materialize(spark, passages.groupBy("anchor").agg(
            F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").select("anchor"), "anchors")
        shared = materialize(spark, passages.join(shared, "anchor", "left_semi"), "shared-passages")
        remove_own(spark, path)  # most passages are unique
        return _find_first(spark, docs, shared, window)


def _find_first(spark: SparkSession, docs: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """The ranges of ``passages`` that an earlier document has, per document."""
    # Any document with a passage can tell its words; the first one counts as its holder.
    distinct = materialize(spark, passages.groupBy("anchor", "print").agg(
        F.min("doc").alias("holder"), *[F.first(c).alias(c) for c in ("doc", "copy", "start", "size")]), "passages")
    shards = (distinct.agg(F.sum("size")).first()[0] or 0) // SHARD_WORDS + 1
    doc = docs.schema["doc"].dataType.simpleString()
    found = (_with_words(docs, distinct).dropDuplicates(["anchor", "print"])
             .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard"))
             .applyInArrow(lambda t: search_shard(t, window),
                           f"anchor long, print long, starts array<int>, stops array<int>, firsts array<{doc}>"))
    found = materialize(spark, found, "first-documents")
    runs = F.filter(F.arrays_zip("starts", "stops", "firsts"), lambda r: r["firsts"] < F.col("doc"))
    spans = F.transform(runs, lambda r: F.struct((F.col("start") + r["starts"]).alias("start"),
                                                 (F.col("start") + r["stops"]).alias("stop")))
    spans = (passages.join(found, ["anchor", "print"]).select("doc", "copy", spans.alias("spans"))
             .where(F.size("spans") > 0)
             .groupBy("doc", "copy").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")))
    return materialize(spark, spans, "spans")


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts' words outside the spans, joined by spaces, with the counts of all and of removed words."""
    sizes, removed, kept = [], [], []
    for text, ranges in zip(texts, spans):
        words = (text.as_py() or "").encode().split()
        gone = np.zeros(len(words) + 1, dtype=np.int64)
        if ranges.is_valid:
            start, stop = (c.to_numpy() for c in ranges.values.flatten())
            np.add.at(gone, start, 1)
            np.add.at(gone, stop, -1)
        stays = np.cumsum(gone[:-1]) == 0
        sizes.append(len(words))
        removed.append(int(len(words) - stays.sum()))
        kept.append(b" ".join(words if removed[-1] == 0 else [words[i] for i in np.flatnonzero(stays)]))
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                                       pa.array(kept, pa.binary()).cast(pa.string())], ["n_words", "n_removed", "kept"])


def drop_repeated(spark: SparkSession, docs: DataFrame, window: int, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """``docs`` with a struct ``unique``: ``n_words``, ``n_removed`` and the text ``kept``.

    Every word goes that lies in ``window`` consecutive words which also start in a
    document with a smaller ``key``.  Windows are judged on the texts as given.  Kept
    words are joined by single spaces.  Null texts have no words.
    """
    spans = repeated_passages(spark, docs, window, key, text)
    same = (docs[f"`{key}`"] == spans["doc"]) & (F.xxhash64(docs[f"`{text}`"]) == spans["copy"])
    unique = F.arrow_udf(_without, "n_words long, n_removed long, kept string")(docs[f"`{text}`"], spans["spans"])
    return docs.join(spans, same, "left").select(*[docs[f"`{c}`"] for c in docs.columns], unique.alias("unique"))
