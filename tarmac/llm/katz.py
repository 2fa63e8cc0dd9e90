"""Katz backoff language model: counted, discounted and evaluated as tables.

The probability of a word after a context is its discounted relative frequency
if the two were seen together, and else the backoff weight of the context times
the word's probability after the next shorter context.  Good-Turing estimates
from the counts of counts say how much to discount, and the weights make the
probabilities after every context sum to exactly one.

A model is a table of n-grams under 64-bit keys.  Unrolling the recursion turns
the log probability of a text into a sum with one ``gain`` per n-gram in it, so
that texts of any number are scored by joins and aggregates.

Nearly every token starts an n-gram of its own, so n-grams take more room than the
texts.  Training and scoring therefore split the texts into words once, store them in
runs of texts, and go through the n-grams in slices, of which only one is shuffled at
a time.  A run sends each of its n-grams once, however many of its texts hold it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tarmac.llm.scratch import batches_of_rows, short_sides_hashed, shuffles_freed
from tarmac.llm.words import LOWER, UPPER
from tarmac.session import work_dir
from tarmac.sinks.storage import materialize, remove_own

TRUSTED = 5   # counts above this are not discounted
END = np.uint64(0)   # key of the token that ends each text
SLICES = 4
BATCH_CHARS = 6_000_000
BATCH_TEXTS = 50_000
FEW_TOKENS = 250_000     # of a slice, not worth dividing among tasks
MANY_GRAMS = 4_000_000   # of a slice, at most about what a task takes
LONG_WORD = 64

PLAIN = bytes.maketrans(b"\t\n\x0b\f\r" + UPPER.encode(), b" " * 5 + LOWER.encode())


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens of all texts in a row, and where each text's tokens end.

    All words are hashed at once, eight bytes of each at a time.  Only the rare long
    ones are hashed one by one.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = memoryview(data or b"")[bounds[0]:bounds[-1]].tobytes().translate(PLAIN)
    bounds = bounds - bounds[0]
    inside = np.frombuffer(raw, dtype=np.uint8) != ord(" ")
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    borders = bounds[(bounds > 0) & (bounds < len(raw))]   # words don't run on into the next text
    begins[borders], stops[borders - 1] = inside[borders], inside[borders - 1]
    starts = np.flatnonzero(begins)
    sizes = np.flatnonzero(stops) + 1 - starts
    eights = np.ndarray(len(raw) + 1, dtype="<u8", buffer=raw + bytes(8), strides=(1,))
    keys = sizes.astype(np.uint64)
    with np.errstate(over="ignore"):
        for at in range(0, LONG_WORD, 8):
            rest = np.flatnonzero(sizes > at)
            if not len(rest):
                break
            unused = (8 * np.maximum(at + 8 - sizes[rest], 0)).astype(np.uint64)
            key = (keys[rest] ^ (eights[starts[rest] + at] << unused)) * np.uint64(0x9E3779B97F4A7C15)
            keys[rest] = key ^ (key >> np.uint64(32))
    for i in np.flatnonzero(sizes > LONG_WORD):
        keys[i] = xxhash.xxh64_intdigest(raw[starts[i]:starts[i] + sizes[i]])
    ends = np.searchsorted(starts, bounds[1:])
    return np.insert(keys, ends, END), ends + np.arange(1, len(texts) + 1)


def _longer(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Keys of n-grams from the keys of their contexts and their last tokens.

    Equals Spark's ``xxhash64(context, token)``, so that tables need not store keys.
    """
    p1, p2, p3, p4, p5 = (np.uint64(p) for p in (
        0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(x: np.ndarray, bits: int) -> np.ndarray:
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    with np.errstate(over="ignore"):
        key = np.full_like(context, 42)
        for part in (context, token):
            key = (key + p5 + np.uint64(8)) ^ (turned(part * p2, 31) * p1)
            key = turned(key, 27) * p1 + p4
            key = (key ^ (key >> np.uint64(33))) * p2
            key = (key ^ (key >> np.uint64(29))) * p3
            key ^= key >> np.uint64(32)
    return key


def _each(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, copied one at a time as they are large."""
    return (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows))


def _planes(values: np.ndarray) -> bytes:
    """The lowest byte of every value, then the next of every value: like bytes compress well side by side."""
    return values.view("u1").reshape(len(values), -1).T.tobytes()


def _of_planes(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(data, dtype="u1").reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


class Grams(NamedTuple):
    """The distinct n-grams of one length in a run of texts, and where they occur."""

    keys: np.ndarray
    context: np.ndarray
    token: np.ndarray
    suffix: np.ndarray   # keys of the n-grams without their first words; empty for words and pairs
    slices: np.ndarray   # that of the context, or of the word if there is none
    times: np.ndarray
    text: np.ndarray     # for each occurrence the number of its text ...
    which: np.ndarray    # ... and of its n-gram; left out for the longest ones of one slice


def _slice(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.int64) % SLICES


def _grams(run: dict, order: int, part: int | None = None) -> Iterator[Grams]:
    """The n-grams of a run up to ``order``, of all slices or of one."""
    words, sizes = np.frombuffer(run["words"], dtype="u8"), np.frombuffer(run["sizes"], dtype="i4")
    codes = _of_planes(run["codes"], "i4")
    text = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    none = words[:0]
    grams = Grams(words, np.zeros_like(words), words, none, _slice(words), np.bincount(codes, minlength=len(words)), text, codes)
    last = codes
    for n in range(1, order + 1):
        if n > 1:
            slices = _slice(grams.keys)
            inside = grams.text[1:] == grams.text[:-1]
            if n == order and part is not None:   # no longer ones need the rest
                inside &= (slices == part)[grams.which[:-1]]
            at = np.flatnonzero(inside)
            # Numbers for n-grams in this run sort faster than their keys, and bring equal contexts together.
            pairs = grams.which[at].astype(np.int64) * len(words) + last[at + 1]
            placed = n < order or part is None
            pairs, *more, times = np.unique(pairs, return_index=n > 2, return_inverse=placed, return_counts=True)
            first, token = np.divmod(pairs, max(len(words), 1))
            context, token = grams.keys[first], words[token]
            suffix = grams.keys[grams.which[at[more[0]] + 1]] if n > 2 else none
            last = last[at + 1]
            grams = Grams(_longer(context, token), context, token, suffix, slices[first], times,
                          grams.text[at], more[-1] if placed else none)
        if part is None or n > 1 and n == order:
            yield grams
        else:
            mine = grams.slices == part
            yield grams._replace(**{c: getattr(grams, c)[mine] for c in ("keys", "context", "token", "slices", "times")},
                                 suffix=grams.suffix[mine] if n > 2 else none)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of bounded text size; a text above it is a run of its own."""
    low = size = 0
    for i, text in enumerate(batch.column("text")):
        more = len(text.as_buffer()) if text.is_valid else 0
        if i > low and (size + more > BATCH_CHARS or i - low == BATCH_TEXTS):
            yield batch.slice(low, i - low)
            low, size = i, 0
        size += more
    if low < batch.num_rows:
        yield batch.slice(low)


def _runs(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` (``doc_id, text``) as runs of numbered words.

    ``words`` has the keys of a run's words, the most frequent first, and ``codes`` the
    number of each token's word.
    """
    schema = StructType([StructField("run", LongType()), StructField("ids", ArrayType(docs.schema["doc_id"].dataType)),
                         *StructType.fromDDL("tokens long, sizes binary, words binary, codes binary").fields])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in _pieces(batch):
                tokens, ends = _tokens(piece.column("text"))
                words, codes, times = np.unique(tokens, return_inverse=True, return_counts=True)
                often = np.argsort(-times)
                rank = np.empty(len(words), dtype="i4")
                rank[often] = np.arange(len(words))
                ids = piece.column("doc_id")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([len(tokens)]),
                     *(pa.array([c]) for c in (np.diff(ends, prepend=0).astype("i4").tobytes(), words[often].tobytes(),
                                               _planes(rank[codes])))],
                    schema.names)
                run += 1

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def _tasks(spark: SparkSession, tokens: int, order: int) -> int:
    """Among how many tasks to deal a slice of the n-grams of so many tokens."""
    usual = min(int(spark.conf.get("spark.sql.shuffle.partitions")), tokens // (SLICES * FEW_TOKENS) + 1)
    return max(usual, tokens * order // (SLICES * MANY_GRAMS))


def _part(keys: np.ndarray, tasks: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)


def _by_part(part: np.ndarray) -> np.ndarray:
    """Order by part; those of a part stay in order."""
    return np.argsort(part.astype(np.uint16) if part.max(initial=0) < 1 << 16 else part, kind="stable")


def _dealt(part: np.ndarray, *columns: np.ndarray) -> tuple[pa.Array, list[pa.Array]]:
    """The parts in the sorted ``part``, and for each of them its run of every column as bytes."""
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    bounds = np.append(starts, len(part))
    return pa.array(part[starts].astype(np.int32)), [pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer((bounds * c.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(c))]) for c in columns]


def _joined(column: pa.Array, kind: str) -> np.ndarray:
    """All values of a column of bytes in a row."""
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(memoryview(data or b"")[bounds[0]:bounds[-1]].tobytes(), dtype=kind)


def _whole_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches ordered by ``part``, cut anew so that no part is in two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column("part").to_numpy()
        # Rows before the last part are complete, and so is what was held if a new part begins.
        while len(part):
            end = int(np.searchsorted(part, part[-1])) or len(part)
            if held and held[-1].column("part")[-1].as_py() != part[0]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(0, end))
            batch, part = batch.slice(end), part[end:]
    if held:
        yield pa.Table.from_batches(held)


def _order(context: np.ndarray, token: np.ndarray) -> np.ndarray:
    """An order that puts equal n-grams next to each other, and nearly all of a context."""
    high = 0xFFFFFF << 40
    mixed = (context.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + token.view(np.uint64)) >> np.uint64(24)
    mixed |= context.view(np.uint64) & np.uint64(high)
    order = np.argsort(mixed)
    same = np.flatnonzero(np.diff(mixed[order]) == 0)
    one, other = order[same], order[same + 1]
    if ((context[one] != context[other]) | (token[one] != token[other])).any():   # one number for two n-grams
        return np.lexsort((token, context))
    return order


def ngram_counts(docs: DataFrame, order: int, part: int, text: str = "text") -> DataFrame:
    """``n, context, token, suffix, count`` of the n-grams up to ``order`` in one slice of ``docs``.

    ``suffix`` is the key of the n-gram without its first word; for pairs, whose
    suffix is ``token``, it is null.
    """
    runs = _runs(docs.select(F.lit(None).cast("long").alias("doc_id"), F.col(text).alias("text")))
    return _counts(runs, 1, order, part, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _counts(runs: DataFrame, shortest: int, order: int, part: int | None, tasks: int) -> DataFrame:
    """The n-grams of one slice or of all, ordered by length and roughly by context in each of ``tasks`` partitions.

    Few n-grams occur in several runs of texts, so they are shuffled in packs and added
    up where all of a part meet.
    """
    names = ["context", "token", "suffix", "count"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in _each(batch):
                for n, grams in enumerate(_grams(run, order, part), 1):
                    if n < shortest:
                        continue
                    to = _part(grams.keys, tasks)
                    by_part = _by_part(to)
                    suffix = grams.suffix[by_part] if n > 2 else np.zeros(len(to), dtype="V0")
                    parts, packs = _dealt(to[by_part], grams.context[by_part], grams.token[by_part], suffix,
                                          grams.times[by_part].astype(np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [parts, pa.array(np.full(len(parts), n, dtype=np.int32)), *packs], ["part", "n", *names])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_parts(batches):
            for n in range(shortest, order + 1):
                rows = table.filter(pc.equal(table["n"], n)).combine_chunks()
                if not rows.num_rows:
                    continue
                context, token, suffix, counts = (_joined(rows[c].combine_chunks(), "i8") for c in names)
                by_key = _order(context, token)
                context, token = context[by_key], token[by_key]
                first = np.flatnonzero(np.append(True, (context[1:] != context[:-1]) | (token[1:] != token[:-1])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), n, dtype=np.int32)), pa.array(context[first]), pa.array(token[first]),
                     pa.array(suffix[by_key][first]) if n > 2 else pa.nulls(len(first), pa.int64()),
                     pa.array(np.add.reduceat(counts[by_key], first))], ["n", *names])

    packs = runs.select("sizes", "words", "codes").mapInArrow(
        count, "part int, n int, context binary, token binary, suffix binary, count binary")
    return (packs.repartitionById(tasks, F.col("part")).sortWithinPartitions("part")
            .mapInArrow(add_up, "n int, context long, token long, suffix long, count long"))


def discounts(of_counts: dict[int, int]) -> list[float]:
    """Good-Turing factors for the counts 1 to ``TRUSTED``, from the counts of counts.

    Where too few n-grams were seen for a factor between 0 and 1, half a count
    is taken off instead.
    """
    seen = [0] + [of_counts.get(r, 0) for r in range(1, TRUSTED + 2)]
    tail = (TRUSTED + 1) * seen[TRUSTED + 1] / seen[1] if seen[1] else 1.0
    factors = []
    for r in range(1, TRUSTED + 1):
        turing = (r + 1) * seen[r + 1] / (r * seen[r]) if seen[r] else 0.0
        factor = (turing - tail) / (1 - tail) if tail < 1 else 0.0
        factors.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return factors


def train(spark: SparkSession, docs: DataFrame, order: int = 2) -> tuple[DataFrame, dict]:
    """A model of ``docs`` (column ``text``) as a table and its totals.

    The table has ``key, n, count, log_p, log_backoff, gain`` and is partitioned by
    ``slice``.  The totals are ``tokens``, ``types`` and ``log_unseen``, the log10
    probability of a token that was never seen.  An empty table gives a model in
    which every token is unseen.
    """
    path, scratch = work_dir(spark, "language-model"), work_dir(spark, "ngrams")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd" if name == "runs" else "snappy").parquet(f"{scratch}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch}/{name}")

    def add(grams: DataFrame) -> None:
        """Put finished n-grams into the model."""
        # A seen n-gram replaces the backoff from its context and the shorter n-gram.
        gain = F.col("log_p") - F.col("over") + F.col("log_backoff")
        (grams.select("key", "n", "count", *[F.col(c).cast("float").alias(c) for c in ("log_p", "log_backoff")],
                      gain.cast("float").alias("gain"), "slice")
         .write.option("compression", "zstd").partitionBy("slice").mode("append").parquet(path))

    with shuffles_freed(spark), short_sides_hashed(spark):
        runs = stored(_runs(docs.select(F.lit(None).cast("long").alias("doc_id"), "text")), "runs")
        tasks = _tasks(spark, runs.agg(F.sum("tokens")).first()[0] or 0, order)
        words = stored(_counts(runs, 1, 1, None, tasks), "words")
        parts = [stored(_counts(runs, 2, order, part, tasks), f"counts-{part}") for part in range(SLICES if order > 1 else 0)]
        remove_own(spark, f"{scratch}/runs")
        counts = reduce(DataFrame.unionAll, parts, words)
        small = counts.where(F.col("count") <= TRUSTED + 1).groupBy("n", "count").agg(F.count("*").alias("of")).collect()
        factors = {n: discounts({r["count"]: r["of"] for r in small if r["n"] == n}) for n in range(1, order + 1)}

        def discounted(n: int) -> Column:
            exact = F.element_at(F.array(*map(F.lit, factors[n])), F.least("count", F.lit(TRUSTED)).cast("int"))
            return F.col("count") * F.when(F.col("count") > TRUSTED, 1.0).otherwise(exact)

        words = words.withColumn("kept", discounted(1))
        tokens, types, kept = words.agg(F.sum("count"), F.count("*"), F.sum("kept")).first()
        tokens, kept = tokens or 0, kept or 0.0
        # Without any discount one more token than was seen leaves room for the unseen.
        total = tokens if kept < tokens else tokens + 1
        unseen = 1 - kept / total
        grams = words.select(F.col("token").alias("key"), "n", "count", F.log10(F.col("kept") / total).alias("log_p"),
                             F.lit(0.0).alias("over"), F.pmod("token", F.lit(SLICES)).cast("int").alias("slice"))
        grams = stored(grams, "grams-1")
        for n in range(2, order + 1):
            shorter = grams.select(F.col("key").alias("suffix"), F.col("log_p").alias("shorter"))
            longer, backoffs = [], []
            for part in range(SLICES):
                found = stored(
                    parts[part].where(F.col("n") == n).withColumn("suffix", F.coalesce("suffix", "token"))
                    .join(shorter, "suffix").select("context", "token", "count", "shorter"), f"found-{n}-{part}")
                found = found.withColumn("kept", discounted(n))
                contexts = found.groupBy("context").agg(
                    F.sum("count").alias("all"), F.sum("kept").alias("all_kept"),
                    F.sum(F.pow(F.lit(10.0), "shorter")).alias("covered"))
                full = F.when(F.col("all_kept") < F.col("all"), F.col("all")).otherwise(F.col("all") + 1)
                backoffs.append(stored(contexts.select("context", full.alias("total"), F.log10(
                    (1 - F.col("all_kept") / full) / F.greatest(1 - F.col("covered"), F.lit(1e-12))).alias("log_backoff")),
                    f"backoffs-{n}-{part}"))
                done = found.join(backoffs[-1], "context").select(
                    F.xxhash64("context", "token").alias("key"), F.lit(n).alias("n"), "count",
                    F.log10(F.col("kept") / F.col("total")).alias("log_p"),
                    (F.col("shorter") + F.col("log_backoff")).alias("over"), F.lit(part).alias("slice"))
                if n == order:
                    add(done.withColumn("log_backoff", F.lit(0.0)))
                    remove_own(spark, f"{scratch}/counts-{part}")
                else:
                    longer.append(stored(done, f"grams-{n}-{part}"))
                remove_own(spark, f"{scratch}/found-{n}-{part}")
            after = reduce(DataFrame.unionAll, backoffs).select(F.col("context").alias("key"), "log_backoff")
            add(grams.join(after, "key", "left").fillna(0.0, ["log_backoff"]))
            grams = reduce(DataFrame.unionAll, longer) if longer else None
        if order == 1:
            add(grams.withColumn("log_backoff", F.lit(0.0)))
        remove_own(spark, scratch)
    model = spark.read.schema("key long, n int, count long, log_p float, log_backoff float, gain float, slice int")
    return model.parquet(path), {"tokens": tokens, "types": types, "log_unseen": math.log10(unseen)}


def score(docs: DataFrame, model: DataFrame, totals: dict, order: int = 2) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of each document.

    ``score`` is the log10 probability of the text, its end included, and
    ``base_score`` that of a unigram model with one added to each count.  Null
    and empty texts consist of their end alone.  Rows with equal ids count as one
    document made of several texts.
    """
    spark, scratch = docs.sparkSession, work_dir(docs.sparkSession, "scores")
    asked = StructType.fromDDL("part int, model boolean, run long, keys binary, gains binary, counts binary, words int")
    answer = "run long, part int, gains binary, counts binary"
    sums_of = StructType([docs.schema["doc_id"], *StructType.fromDDL("n_tokens long, n_known long, base double, gains double").fields])

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{scratch}/{name}")
        return spark.read.schema(df.schema).parquet(f"{scratch}/{name}")

    def rows(parts: pa.Array, **columns: pa.Array) -> pa.RecordBatch:
        columns |= {"part": parts, "model": pa.array(np.full(len(parts), "gains" in columns))}
        return pa.RecordBatch.from_arrays(
            [columns.get(f.name, pa.nulls(len(parts), to_arrow_type(f.dataType))) for f in asked], asked.names)

    def questions(part: int):
        """Each n-gram of a run of texts, words first."""
        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for run in _each(batch):
                    words, *longer = (g.keys for g in _grams(run, order, part))
                    keys = np.concatenate([words, *longer])
                    to = _part(keys, tasks)
                    by_part = _by_part(to)
                    parts, (packs,) = _dealt(to[by_part], keys[by_part])
                    n_words = np.bincount(to[:len(words)], minlength=tasks)[parts.to_numpy()]
                    yield rows(parts, run=pa.array(np.full(len(parts), run["run"])), keys=packs, words=pa.array(n_words.astype(np.int32)))
        return ask

    def values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The model's n-grams, a bounded number at a time."""
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= 1_000_000:
                yield pack(held)
                held, size = [], 0
        if size:
            yield pack(held)

    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [pa.Table.from_batches(held)[c].to_numpy() for c in ("key", "gain", "count")]
        to = _part(columns[0].view(np.uint64), tasks)
        by_part = _by_part(to)
        parts, packs = _dealt(to[by_part], *(c[by_part] for c in columns))
        return rows(parts, **dict(zip(("keys", "gains", "counts"), packs)))

    def answers(part: int):
        """What the model says about the n-grams of each run, in their order; the model comes first."""
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = [(np.array([~END]), np.zeros(1, np.float32), np.zeros(1, np.int64))]
            for batch in batches:
                n_model = int(pc.sum(batch.column("model")).as_py() or 0)
                if n_model:
                    known.append(tuple(_joined(batch.column(c).slice(0, n_model), kind)
                                       for c, kind in (("keys", "u8"), ("gains", "f4"), ("counts", "i8"))))
                if n_model < batch.num_rows and len(known) > 1:
                    keys, gains, counts = (np.concatenate(c) for c in zip(*known))
                    by_key = np.argsort(keys)
                    known = [(keys[by_key], gains[by_key], counts[by_key])]
                for row in _each(batch.slice(n_model).select(["run", "part", "keys", "words"])):
                    keys, gains, counts = known[0]
                    wanted = np.frombuffer(row["keys"], dtype="u8")
                    at = np.searchsorted(keys, wanted)
                    seen = keys[at] == wanted
                    words = slice(row["words"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["run"]]), pa.array([part * tasks + row["part"]], pa.int32()),
                         pa.array([_planes(np.where(seen, gains[at], np.float32(0)))]),
                         pa.array([np.where(seen[words], counts[at[words]], 0).tobytes()])], ["run", "part", "gains", "counts"])
        return look_up

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums per text, from each run of texts and the answers to it."""
        for table in _whole_parts(batches):
            starts = np.flatnonzero(np.diff(table["part"].to_numpy(), prepend=-1))
            for low, high in zip(starts, [*starts[1:], table.num_rows]):
                run, told = table.slice(low, 1), table.slice(low + 1, high - low - 1)
                levels = list(_grams(run.select(["words", "codes", "sizes"]).to_pylist()[0], order))
                keys, slices = (np.concatenate([getattr(g, c) for g in levels]) for c in ("keys", "slices"))
                asked_as = _by_part(slices * tasks + _part(keys, tasks))
                gains, counts = np.empty(len(keys)), np.empty(len(levels[0].keys))
                gains[asked_as] = np.concatenate([_of_planes(x, "f4") for x in told["gains"].to_pylist()])
                counts[asked_as[asked_as < len(counts)]] = _joined(told["counts"].combine_chunks(), "i8")
                ids = run["ids"].combine_chunks().flatten()
                text, which = levels[0].text, levels[0].which
                n_tokens, n_known, base = (np.bincount(text, weights, len(ids)) for weights in (
                    None, (counts > 0)[which], np.log10(counts + 1)[which]))
                gain, done = np.zeros(len(ids)), 0
                for g in levels:
                    gain += np.bincount(g.text, gains[done:done + len(g.keys)][g.which], len(ids))
                    done += len(g.keys)
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(c.astype(np.int64)) for c in (n_tokens, n_known)), pa.array(base), pa.array(gain)], sums_of.names)

    of_model = model.select("key", "gain", "slice", F.when(F.col("n") == 1, F.col("count")).otherwise(F.lit(0)).alias("count"))
    with shuffles_freed(spark):
        runs = stored(_runs(docs), "runs")
        tasks = _tasks(spark, max(totals["tokens"], runs.agg(F.sum("tokens")).first()[0] or 0), order)
        told = []
        with batches_of_rows(spark):   # a task's share is bounded already
            for part in range(SLICES):
                packs = of_model.where(F.col("slice") == part).drop("slice").mapInArrow(values, asked)
                told.append(stored(
                    runs.select("run", "sizes", "words", "codes").mapInArrow(questions(part), asked).unionAll(packs)
                    .repartitionById(tasks, F.col("part")).sortWithinPartitions(F.desc("model")).mapInArrow(answers(part), answer),
                    f"answers-{part}"))
        told = reduce(DataFrame.unionAll, told).withColumnsRenamed({"part": "at", "run": "part"})
        runs = runs.drop("tokens").withColumnRenamed("run", "part").withColumn("at", F.lit(-1))
        sums = []
        for part in range(SLICES):   # of the runs, to shuffle some at a time
            some = runs.unionByName(told, allowMissingColumns=True).where(
                F.pmod(F.xxhash64("part"), F.lit(SLICES)) == part)
            summed = some.repartition("part").sortWithinPartitions("part", "at").mapInArrow(add_up, sums_of)
            sums.append(materialize(spark, summed, "scores"))
        remove_own(spark, scratch)
    summed = reduce(DataFrame.unionAll, sums).groupBy("doc_id").agg(
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "gains")])
    base = math.log10(totals["tokens"] + totals["types"] + 1)
    return summed.select(
        "doc_id", "n_tokens", "n_known", (F.col("base") - F.col("n_tokens") * base).alias("base_score"),
        (F.col("gains") + (F.col("n_tokens") - F.col("n_known")) * totals["log_unseen"]).alias("score"))
