"""Proofs of rows, repeated passages and texts with their middle last, each against a plain version."""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import fill_in_middle, fm_index, merkle, queries, substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def save(spark, folder, rows, schema="doc_id long, text string, lang string, source string, n_chars long"):
    """The rows, made up for the test, as the documents of a folder."""
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


# --- proofs ------------------------------------------------------------------------

def plain_tree(leaves):
    """The root of a list of hashes, and for each of them the hashes beside its way there."""
    beside = [[] for _ in leaves]
    nodes = [(h, [i]) for i, h in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for start in range(0, len(nodes), 16):
            run = nodes[start:start + 16]
            for i, (_, members) in enumerate(run):
                for m in members:
                    beside[m].append(([h for h, _ in run[:i]], [h for h, _ in run[i + 1:]]))
            above.append((sha("".join(h for h, _ in run)), [m for _, members in run for m in members]))
        nodes = above
    return nodes[0][0], beside


def leaf_of(row, text):
    values = (row[0], row[3], row[2], row[4], text)
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def lowered(text):
    return None if text is None else re.sub("[A-Z]+", lambda m: m.group().lower(), text)


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16}, {None: 1, "a": 17}, {None: 3, "": 1, "b": 300, "ä": 2, "\U0001f600": 1},
    {f"s{i}": 1 for i in range(40)}])
def test_proofs_equal_a_tree_built_in_memory(spark, scratch, sizes):
    rows, doc = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            rows.append((doc, random.choice([None, "", "Größe X", "plain", f"Text {doc}"]), None, source, doc % 3 or None))
            doc += 7
    random.shuffle(rows)
    groups = {}
    for row in sorted(rows):
        groups.setdefault(row[3], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_tree([leaf_of(r, r[1]) for r in groups[s]]) for s in order]
    root, above = plain_tree([t[0] for t in trees])
    want = {}
    for source, (subroot, beside), more in zip(order, trees, above):
        for row, own in zip(groups[source], beside):
            proof = own + more
            changed = zlib.crc32(str(row[0]).encode()) % 5 == 0
            h = leaf_of(row, lowered(row[1]) if changed else row[1])
            for before, after in proof:
                h = sha("".join([*before, h, *after]))
            want[row[0]] = (leaf_of(row, row[1]), subroot, root,
                            sha("".join(h for b, a in proof for h in b + a)), h, h == root)
    got = {r[0]: tuple(r[1:]) for r in queries.row_proofs(spark, save(spark, scratch, rows)).collect()}
    assert got == want


def test_proofs_of_repeated_rows_missing_keys_and_nothing(spark):
    rows = spark.createDataFrame([(1, "x", 5), (1, "x", 5), (None, "x", 6), (2, None, 7)],
                                 "doc_id long, source string, place int")
    rows = rows.withColumn("leaf", merkle.row_digest(F.col("doc_id"), F.col("place")))
    proved = merkle.manifest(spark, rows, "source", "doc_id").withColumn(
        "folded", merkle.folded(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(r.place for r in proved) == [5, 5, 6, 7]
    assert all(r.folded == r.root for r in proved) and len({r.root for r in proved}) == 1
    assert merkle.manifest(spark, rows.limit(0), "source", "doc_id").collect() == []


# --- repeated passages -------------------------------------------------------------

def plain_dedup(rows, window):
    """What stays of each document by comparing all windows of all documents."""
    first = {}
    words = {doc: WORD.findall(text or "") for doc, text in rows}
    for doc, found in words.items():
        for i in range(len(found) - window + 1):
            key = tuple(found[i:i + window])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, found in words.items():
        gone = set()
        for i in range(len(found) - window + 1):
            if first[tuple(found[i:i + window])] < doc:
                gone.update(range(i, i + window))
        out[doc] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    return out


def test_index_counts_every_pattern():
    rng = np.random.default_rng(3)
    words = np.append(rng.integers(1, 5, 400), 0)
    index = fm_index.FMIndex(words, 6)
    ends = np.arange(6, 400)
    found, low, high = index.match(words, ends, 6)
    for end, size, a, b in zip(ends, found, low, high):
        places = [i for i in range(len(words) - size + 1) if (words[i:i + size] == words[end - size:end]).all()]
        assert sorted(index.order[a:b]) == places if size else True
        if size < 6:  # one word more stands nowhere else
            longer = words[end - size - 1:end]
            assert sum((words[i:i + size + 1] == longer).all() for i in range(len(words) - size)) == 1


@pytest.mark.parametrize("vocabulary", [2, 30, 5000])
def test_repeated_passages_equal_a_comparison_of_all_windows(spark, scratch, vocabulary):
    rng = random.Random(vocabulary)

    def prose(n):
        return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]

    shared = [prose(n) for n in (12, 13, 14, 40, 90)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one"), (4, " ".join(prose(3000)))]
    for doc in range(5, 90):
        parts = [prose(rng.randrange(30)) for _ in range(4)] + rng.choices(shared, k=rng.randrange(3))
        rng.shuffle(parts)
        rows.append((doc, rng.choice([" ", "\n", "\r\n ", "  "]).join(w for p in parts for w in p)))
    rows += [(90, rows[20][1]), (91, rows[20][1]), (92, " ".join(["again"] * 400)), (93, " ".join(["again"] * 50))]
    folder = save(spark, scratch, [(d, t, None, None, None) for d, t in rows])
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256)
           for r in queries.repeated_passages(spark, folder).collect()}
    assert got == {d: (n, gone, sha(kept)) for d, (n, gone, kept) in plain_dedup(rows, 13).items()}


def test_repeated_keys_and_other_columns_stay(spark):
    text = " ".join(f"word{i}" for i in range(20))
    docs = spark.createDataFrame([("b", text, 1), ("b", text, 2), ("a", text + " end", 3), (None, text, 4), ("b", "x " + text, 5)],
                                 "doc_id string, text string, start int")
    got = {r.start: r.unique.n_removed for r in substring_dedup.drop_repeated(spark, docs, 13).collect()}
    assert got == {1: 20, 2: 20, 3: 0, 4: 0, 5: 20}
    assert substring_dedup.drop_repeated(spark, docs.limit(0), 13).collect() == []


def test_frequent_word_groups_do_not_change_the_result(spark):
    """A line that most documents have, each with other text around it."""
    line = " ".join(f"notice{i}" for i in range(9))
    rows = [(i, f"{' '.join(f'a{i}b{j}' for j in range(9))} {line} {' '.join(f'c{i}d{j}' for j in range(9))}")
            for i in range(60)]
    rows.append((60, rows[7][1]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.unique.n_words, r.unique.n_removed, r.unique.kept)
           for r in substring_dedup.drop_repeated(spark, docs, 13).collect()}
    assert got == plain_dedup(rows, 13)


# --- middles -----------------------------------------------------------------------

def test_middles_equal_cuts_of_python_strings(spark, scratch):
    rng = random.Random(5)
    texts = [None, "", "a", "é", "\U0001f600", "keeps <S> as it is", "<", "<P", "S>", "P><", "\n\n"]
    texts += ["".join(rng.choices("ab<>PSM é€\U0001f600\n", k=rng.randrange(1, 60))) for _ in range(500)]
    texts.append("€x" * 300_000)
    rows = [(i * 3 - 20, t, None, None, None) for i, t in enumerate(texts)]
    want = {}
    for doc, text, *_ in rows:
        text = text or ""
        n = len(text)
        h = [int(sha(f"1:{doc}")[8 * i:8 * i + 8], 16) for i in range(4)]
        low, high = sorted(x % (n + 1) for x in h[:2])
        prefix, middle, suffix = text[:low], text[low:high], text[high:]
        if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            form, output, sizes = "plain", text, (None, None)
        else:
            form = "spm" if h[3] % 100 < 20 else "psm"
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
            sizes = (low, high - low)
        want[doc] = (n, form, *sizes, sha(output), sha(text))
    got = {r[0]: tuple(r[1:]) for r in queries.middle_last(spark, save(spark, scratch, rows)).collect()}
    assert got == want


def test_middles_keep_other_columns_and_rows_without_a_key(spark):
    docs = spark.createDataFrame([(None, "abc", 1), (None, "abc", 2)], "doc_id long, text string, n int")
    rows = fill_in_middle.fill_in_middle(docs).collect()
    assert sorted(r.n for r in rows) == [1, 2] and rows[0].middle == rows[1].middle
    assert fill_in_middle.fill_in_middle(docs.limit(0)).collect() == []


def test_places_convert_both_ways():
    text = "a€b\U0001f600éc" * 5
    index = fill_in_middle.Exceptions.of(np.frombuffer(text.encode(), dtype=np.uint8))
    chars = np.arange(len(text) + 1)
    places = np.array([len(text[:i].encode()) for i in chars])
    assert (index.to_bytes(chars) == places).all() and (index.to_chars(places) == chars).all()
