"""Operators over documents against plain Python versions of the same results."""

import collections
import itertools
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from tarmac.llm import decontamination, katz, licenses, line_dedup, mixing, quality_rules, queries, simhash
from tarmac.sources.tables import read_table

WHITE = " \t\n\x0b\f\r"
DOCS = "doc_id long, text string, lang string, source string, n_chars long"

# Made-up texts: empty, without words, repeated, broken lines and near copies.
LONG = " ".join(f"word{i % 97}x{i % 13}" for i in range(3000))
COPY = " ".join(f"term{i}" for i in range(400))
TEXTS = [None, "", "  \t\n ", "one", "one two", "one two", LONG, COPY, COPY, COPY + " more", COPY.upper(),
         "A shared line of text\nÉcole A\n\nown line number one", " a shared LINE of text \r\nown\nown",
         "x\na shared line of text\na shared line of text\ny", "MIT License and the mit  license",
         "SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND BSD-3-Clause", "# $ % & | < > *" * 30,
         "the cat and the dog sat on the mat with a hat " * 12]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "src" + str(i % 3) if i % 5 else None, len(t or "")) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module", params=["made", "odd"])
def any_docs(request, spark, docs, odd):
    return docs if request.param == "made" else read_table(spark, odd, "documents")


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_quality_counts(spark, any_docs):
    got = by_id(quality_rules.judge_quality(any_docs))
    for r in any_docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times = collections.Counter(windows)
        repeated = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in (r.text or "").split("\n") if x.strip(WHITE)]
        g = got[r.doc_id]
        assert (g.n_words, g.word_chars, g.n_symbols, g.n_dup_lines, g.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")),
            len(lines) - len(set(lines)), len(repeated))
        assert g.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert g.kept <= (not g.base_failed)


def test_quality_keeps_columns(spark, docs):
    clean = " ".join(f"the plan {i} of" for i in range(30))
    extra = spark.createDataFrame([(1, clean, clean, 3), (2, "no", clean, 4)],
                                  "doc_id long, text string, kept string, n_words int")
    assert quality_rules.keep_good(extra).collect() == [(1, clean, clean, 3)]


def test_quality_rules_fit_the_language(spark):
    # Made-up texts of distinct words without any listed stop word.
    russian = " ".join(f"слово{i}" for i in range(30))
    chinese = "，\n".join(f"{i}这是一个没有空格的很长的中文句子" for i in range(30))
    english = " ".join(f"word{i}" for i in range(30))
    refrain = "\n".join(["Oh yes", " ".join(f"the line {i}" for i in range(20)), "Oh yes"])
    echo = "\n".join(f"the {i % 9} {'long' * 2} tale" if i % 2 else f"of {i}" for i in range(60))
    rows = spark.createDataFrame([
        (1, russian, "ru"), (2, chinese, "zh-Hans"), (3, english, "en"), (4, english, "EN-gb"), (5, english, None),
        (6, refrain, "en"), (7, echo, "en")], "doc_id long, text string, lang string")
    failed = {i: r.failed_rules for i, r in by_id(quality_rules.judge_quality(rows)).items()}
    assert failed == {1: [], 2: [], 3: ["stop_words"], 4: ["stop_words"], 5: [], 6: [], 7: ["repeated_lines"]}
    assert {r.doc_id for r in quality_rules.keep_good(rows).collect()} >= {1, 2, 5, 6}


def test_shared_lines_stay_in_first_document(spark, any_docs):
    holders = collections.defaultdict(set)

    def key(line):
        return lower(line.strip(WHITE))
    rows = any_docs.collect()
    for r in rows:
        for line in (r.text or "").split("\n"):
            holders[key(line)].add(r.doc_id)
    got = by_id(line_dedup.drop_lines(any_docs, line_dedup.repeated_lines(spark, any_docs)))
    for r in rows:
        lines = (r.text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == r.doc_id]
        g = got[r.doc_id]
        assert (g.n_lines, g.n_dropped, g.text or "") == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_line_dedup_with_missing_ids(spark):
    rows = spark.createDataFrame([(None, "a line to share"), (5, "a line to share"), (7, "a line to share")],
                                 "doc_id long, text string")
    got = line_dedup.drop_lines(rows, line_dedup.repeated_lines(spark, rows))
    assert {(r.doc_id, r.text) for r in got.collect()} == {(None, "a line to share"), (5, "a line to share"), (7, "")}


def slow_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, any_docs):
    rows = any_docs.collect()
    prints = {r.doc_id: slow_print(r.text) for r in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a], changed = group[b], True
    got = by_id(simhash.simhash_groups(spark, any_docs, 3, 3))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints}


@pytest.mark.parametrize("max_bits", [1, 2, 3, 6])
def test_close_pairs_miss_none(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(4):
            prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 8))))
    prints = sorted(prints)
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    got = simhash.close_pairs(spark.createDataFrame(signed, "print long, node long"), max_bits).collect()
    assert {(min(r), max(r)) for r in got} == {
        (i, j) for j in range(len(prints)) for i in range(j) if (prints[i] ^ prints[j]).bit_count() <= max_bits}


def test_passages_of_items(spark, any_docs, odd):
    items = read_table(spark, odd, "benchmark").unionByName(spark.createDataFrame(
        [(900, "one TWO"), (901, "term5, term6"), (902, ""), (903, None), (904, " ".join(COPY.split()[50:75])),
         (904, "one")], "item_id long, text string"))

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = collections.defaultdict(set)
    for r in items.collect():
        words = split(r.text)
        n = min(10, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[i:i + n])].add("" if r.item_id is None else str(r.item_id))
    index = decontamination.build_index(spark, any_docs.select("doc_id", "text"))
    got = by_id(decontamination.find_items(index, items).withColumn("n_hit", decontamination.words_hit()))
    for r in any_docs.collect():
        words, hit, found = split(r.text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= owners
        g = got[r.doc_id]
        assert (g.n_words, g.n_hit, g["items"]) == (len(words), len(hit), sorted(found))
        assert set(g["items"]) <= set(g.near_items)


def test_passages_with_slack(spark):
    item = "a1 b2 c3 d4 e5 f6 g7 h8 i9 j0"
    rows = spark.createDataFrame([(1, item.replace("d4", "d4 x")), (2, item.replace("e5 ", "")), (3, item[::-1])],
                                 "doc_id long, text string")
    index = decontamination.build_index(spark, rows)
    got = by_id(decontamination.find_items(index, spark.createDataFrame([(7, item)], "item_id long, text string")))
    assert [(got[i]["items"], got[i].near_items) for i in (1, 2, 3)] == [([], ["7"]), ([], []), ([], [])]


def test_passages_of_items_in_blocks(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, "one two"), (2, COPY), (3, LONG), (4, "shared line"), (5, None)],
                                  "item_id long, text string")
    index = decontamination.build_index(spark, docs.select("doc_id", "text"))
    whole = by_id(decontamination.find_items(index, items).withColumn("n_hit", decontamination.words_hit()))
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 12_000)
    split = by_id(decontamination.find_items(index, items).withColumn("n_hit", decontamination.words_hit()))
    assert len(whole) == len(TEXTS) and any(r.n_hit for r in whole.values())
    for i, r in whole.items():
        s = split[i]
        assert (s.n_words, s.n_hit, s["items"], s.near_items) == (r.n_words, r.n_hit, r["items"], r.near_items)


def test_windows_come_in_bounded_pieces(monkeypatch):
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 2)
    sizes = [0, 5, 1, 3, 0, 4]
    hashes, ends = np.arange(sum(sizes), dtype=np.uint64), np.cumsum(sizes)
    pieces = list(decontamination.phrases(hashes, ends, 3))
    found = sorted((int(o), tuple(w.tolist())) for windows, owners in pieces for w, o in zip(windows, owners))
    assert all(len(owners) <= 2 for _, owners in pieces)
    assert found == sorted((i, tuple(range(e - n + at, e - n + at + min(3, n))))
                           for i, (n, e) in enumerate(zip(sizes, ends.tolist())) if n for at in range(max(1, n - 2)))
    assert not list(decontamination.phrases(hashes[:0], ends[:1], 3))


def test_license_statements(spark, any_docs):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    got = by_id(licenses.scan_licenses(any_docs).select("doc_id", "license.*"))
    for r in any_docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(r.text))
        found = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
        starts = [i for i, _ in found]
        g = got[r.doc_id]
        assert (g.n_words, g.n_base, g.first_word, g.last_word, g.base_labels) == (
            len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in found})))
        assert set(g.base_labels.split(",")) <= set(g.labels.split(",")) | {""} and 0 <= g.score <= 1


def test_license_expressions():
    assert licenses.evaluate(" (mit or gpl-2.0-only) and bsd-3-clause ") == ({"mit", "gpl-2.0-only", "bsd-3-clause"}, 1.0)
    labels, free = licenses.evaluate("gpl-2.0-only with classpath-exception-2.0 and mit */")
    assert labels == {"gpl-2.0-only", "mit"} and free == pytest.approx(0.5)
    assert licenses.evaluate("mit or gpl-2.0-only and agpl-3.0")[1] == 1.0  # "and" binds first
    assert [licenses.evaluate(x) for x in ("", "and mit", "(mit", "mit or", ")")] == [None] * 5


def test_license_notices_with_full_stops_and_reserved_rights(spark):
    def said(text):
        return licenses.scan(text, licenses._automaton())[5:]
    assert said("SPDX-License-Identifier: MIT.") == ("mit", 1.0)
    assert said("SPDX-License-Identifier: GPL-2.0.") == ("gpl-2.0", 0.4)
    assert said("Copyright. All rights reserved. BSD License") == ("bsd,reserved", 1.0)
    assert said("All rights reserved.") == ("reserved", 0.0)


def test_likelihood_sums_to_one_and_beats_base(spark, any_docs):
    train, order = any_docs.select("doc_id", "text"), 3
    model, totals = katz.train(spark, train, order)
    scored = by_id(katz.score(train, model, totals, order))
    tokens = collections.Counter()
    for r in train.collect():
        words = lower(r.text).encode().split() + [b"\n"]
        tokens.update(words)
    total, types = sum(tokens.values()), len(tokens)
    assert (totals["tokens"], totals["types"]) == (total, types)
    for r in train.collect():
        words = lower(r.text).encode().split() + [b"\n"]
        s = scored[r.doc_id]
        assert (s.n_tokens, s.n_known) == (len(words), len(words))
        assert s.base_score == pytest.approx(sum(math.log10((tokens[w] + 1) / (total + types + 1)) for w in words))
    assert sum(s.score for s in scored.values()) > sum(s.base_score for s in scored.values())
    # After the commonest contexts the probabilities of all words and of an unseen one sum to one.
    words = sorted(tokens)[:600] if types > 600 else sorted(tokens)
    if len(words) == types:
        known = {w: int(katz._tokens(pa.array([w.decode()]))[0][0]) for w in words}
        rows = {r.key: r for r in model.collect()}

        def signed(x):
            return int(np.uint64(x).view(np.int64)) if isinstance(x, int) else int(x.view(np.int64))

        def log_p(context, word):
            """Backoff evaluated by its recursion."""
            if not context:
                return rows[signed(known[word])].log_p
            keys = np.array([known[context[0]]], dtype=np.uint64)
            for w in context[1:]:
                keys = katz._longer(keys, np.array([known[w]], dtype=np.uint64))
            whole = katz._longer(keys, np.array([known[word]], dtype=np.uint64))
            if signed(whole[0]) in rows:
                return rows[signed(whole[0])].log_p
            seen = rows.get(signed(keys[0]))
            return (seen.log_backoff if seen else 0.0) + log_p(context[1:], word)
        for context in ([], [b"the"], [b"and", b"the"], [b"one"], [b"a", b"shared"]):
            back = sum((rows[signed(known[w])].log_backoff if len(context[i:]) == 1 else 0.0)
                       for i, w in enumerate(context))
            if len(context) == 2:
                key = katz._longer(np.array([known[context[0]]], np.uint64), np.array([known[context[1]]], np.uint64))
                back += rows[signed(key[0])].log_backoff if signed(key[0]) in rows else 0.0
            assert sum(10 ** log_p(context, w) for w in words) + 10 ** (back + totals["log_unseen"]) == pytest.approx(1)
        r = next(r for r in train.collect() if r.text and r.text.startswith("the cat"))
        said = r.text.encode().split() + [b"\n"]
        assert scored[r.doc_id].score == pytest.approx(sum(log_p(said[max(0, i - 2):i], w) for i, w in enumerate(said)))


def test_tokens_of_odd_texts():
    texts = ["One  two", None, "", " two\u00a0\u00c9 ", "\x1cONE", "one", "\n\t", "eno two two",
             *(f"{'x' * n} {'x' * (n - 1)}y x{'X' * n}" for n in (7, 8, 9, 16, 63, 64, 65, 200))]
    column = pa.array(["left out", *texts]).slice(1)
    keys, ends = katz._tokens(column)
    wanted = [[*lower(t).encode().split(), b"\n"] for t in texts]
    assert ends.tolist() == np.cumsum([len(w) for w in wanted]).tolist()
    flat = [w for words in wanted for w in words]
    assert len(set(zip(flat, keys.tolist()))) == len(set(flat)) == len(set(keys.tolist()))
    assert katz._tokens(pa.array([None, ""], pa.string()))[1].tolist() == [1, 2]


def test_ngram_keys_equal_sparks_hash(spark):
    pairs = [(0, 0), (1, -1), (-(2 ** 63), 2 ** 63 - 1), (123456789, -987654321)]
    made = katz._longer(*(np.array(side, dtype=np.int64).view(np.uint64) for side in zip(*pairs))).view(np.int64)
    rows = spark.createDataFrame(pairs, "a long, b long").select("a", "b", F.xxhash64("a", "b").alias("key")).collect()
    assert {(r.a, r.b): r.key for r in rows} == dict(zip(pairs, made.tolist()))


def test_ngrams_are_shuffled_in_packs_and_added_up(spark):
    docs = spark.range(4000).select(F.concat_ws(" ", F.lit("a b"), F.col("id") % 50, F.lit("a b")).alias("text")).repartition(7)
    found = [katz.ngram_counts(docs, 2, part) for part in range(katz.SLICES)]
    # Counting row by row in Spark takes a row per n-gram through the shuffle.
    assert not any("HashAggregate" in df._jdf.queryExecution().executedPlan().toString() for df in found)
    counts = [r for df in found for r in df.collect()]
    assert len({(r.n, r.context, r.token) for r in counts}) == len(counts) == 53 + 102
    assert collections.Counter(r["count"] for r in counts) == {8000: 3, 4000: 2, 80: 150}


def test_a_run_of_texts_sends_each_ngram_once(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a b a b c").alias("text")).coalesce(1)
    runs = katz._runs(docs).collect()
    assert sum(len(r.ids) for r in runs) == 3000 and sum(r.tokens for r in runs) == 18000
    for run in runs:   # words a, b, c and the end; pairs ab, ba, bc and c with the end
        grams = [list(katz._grams(run.asDict(), 2, part)) for part in range(katz.SLICES)]
        assert [sum(len(slice_[n].keys) for slice_ in grams) for n in (0, 1)] == [4, 4]
    # Packs for a few texts are not divided among all partitions, and tasks stay bounded for many.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert katz._tasks(spark, 18000, 2) == 1 and katz._tasks(spark, 10 ** 8, 2) >= partitions
    assert katz._tasks(spark, 10 ** 10, 2) * katz.SLICES * katz.MANY_GRAMS >= 2 * 10 ** 10 - katz.SLICES * katz.MANY_GRAMS


def test_equal_ngrams_stand_together():
    # The third context and token mix to the same number as the first ones.
    step = 1 << 4
    context = np.array([0, 7, 0, 0, 7], dtype=np.int64)
    token = np.array([step, 5, step + 1, step, 5], dtype=np.int64)
    order = katz._order(context, token)
    found = list(zip(context[order].tolist(), token[order].tolist()))
    assert sum(a != b for a, b in zip(found, found[1:])) == len(set(found)) - 1


def test_parts_stay_whole_across_batches():
    parts = [0, 0, 1, 1, 1, 1, 2, 3, 3, 5]
    for cuts in ([], [2], [3, 5], [1, 2, 6, 9], [0, 4, 4, 7], list(range(10))):
        bounds = [0, *cuts, len(parts)]
        batches = [pa.RecordBatch.from_pydict({"part": pa.array(parts[a:b], pa.int32())}) for a, b in zip(bounds, bounds[1:])]
        got = [t["part"].to_pylist() for t in katz._whole_parts(iter(batches))]
        assert sum(got, []) == parts
        assert all(a[-1] < b[0] for a, b in zip(got, got[1:]))


def test_unseen_words_and_empty_training(spark, docs):
    model, totals = katz.train(spark, docs.limit(0), 2)
    scored = by_id(katz.score(docs.select("doc_id", "text"), model, totals))
    assert scored[3].n_known == 0 and scored[3].n_tokens == 2 and scored[3].score <= 0


def test_likelihood_looks_two_words_back(spark):
    rows = [(i, ("x b c", "y b d")[i % 2]) for i in range(160)]
    docs = spark.createDataFrame([(1, "x b c"), (2, "y b c")], "doc_id long, text string")
    model, totals = katz.train(spark, spark.createDataFrame(rows, docs.schema), 3)
    scores = by_id(katz.score(docs, model, totals, 3))
    # Both texts consist of equally frequent words and pairs; only one ends as such texts do.
    assert scores[1].score > scores[2].score + 0.5


def test_mix_meets_targets(spark, any_docs):
    rows = mixing.mix_sources(spark, any_docs, F.array("source"), F.size(F.split("text", " ")))
    got = rows.collect()
    assert sorted(got) == sorted(mixing.mix_sources(spark, any_docs.repartition(5), F.array("source"),
                                                    F.size(F.split("text", " "))).collect())
    sources = collections.defaultdict(list)
    for r in got:
        assert r.taken <= 2 * r["size"]
        sources[r.sources[0]].append(r)
    for of_source in sources.values():
        largest = max(r["size"] for r in of_source)
        miss = of_source[0].target - sum(r.taken for r in of_source)
        assert -1 <= miss <= 1 + (largest if len(of_source) < 20 else 0.01 * of_source[0].target)
    total = sum(r["size"] for r in got)
    assert sum(rs[0].target for rs in sources.values()) == pytest.approx(1.5 * total)


def test_flow_serves_overlapping_sources():
    # Text of both sources must go to b, as a is served by its own text alone.
    assert mixing.route([10, 10], [["a"], ["a", "b"]], {"a": 10, "b": 10}, 2) == [10, 10]
    assert mixing.route([10, 10], [["a", "b"], ["a"]], {"a": 10, "b": 10}, 2) == [10, 10]
    # Only repetition can fill the rest, and never beyond the limit.
    assert mixing.route([10], [["a"]], {"a": 15}, 2) == [15]
    assert mixing.route([10, 0], [["a"], ["b"]], {"a": 50, "b": 5}, 2) == [20, 0]


def test_flows_are_cheapest_of_all():
    """Small random flows against every way to use the sets up to twice."""
    rng = random.Random(9)

    def can_serve(used, members, quotas):
        """Whether some split of each set's tokens among its sources keeps all quotas."""
        return all(sum(u for u, m in zip(used, members) if set(m) <= set(some)) <= sum(quotas[s] for s in some)
                   for n in range(1, 4) for some in itertools.combinations("abc", n))

    for _ in range(60):
        members = [rng.sample("abc", rng.randrange(1, 4)) for _ in range(3)]
        capacity = [rng.randrange(4) for _ in members]
        quotas = {s: rng.randrange(7) for s in "abc"}

        def worth(used):
            return sum(used), -sum(max(0, u - c) for u, c in zip(used, capacity))
        got = mixing.route(capacity, members, quotas, 2)
        ways = itertools.product(*[range(2 * c + 1) for c in capacity])
        assert can_serve(got, members, quotas)
        assert worth(got) == max(worth(w) for w in ways if can_serve(w, members, quotas))


def test_many_sources_and_overlapping_ones(spark):
    many = spark.range(200_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("site"), "id").alias("source"))
    size = F.col("doc_id") % 5
    rows = mixing.mix_sources(spark, many, F.array("source"), size).agg(
        F.count("*"), F.count_if(~(F.col("target") - F.col("taken")).between(-1, F.col("size") + 1)),
        F.count_if(F.col("taken") > 2 * F.col("size")), F.countDistinct("sources"), F.sum("target"), F.sum("size")).first()
    assert tuple(rows)[:4] == (200_000, 0, 0, 200_000) and rows[4] == pytest.approx(1.5 * rows[5])
    both = spark.createDataFrame([(i, ["a", "b"] if i < 50 else ["a"] if i < 100 else ["c"]) for i in range(150)],
                                 "doc_id long, sources array<string>")
    taken = collections.Counter()
    for r in mixing.mix_sources(spark, both, F.col("sources"), F.lit(10), weights=(1, 1, 1), share=1).collect():
        taken[tuple(r.sources)] += r.taken
    # a and b want 500 words each and c as much; all text is used once.
    assert taken == {("a", "b"): 500, ("a",): 500, ("c",): 500}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    index = decontamination.build_index(spark, none.select("doc_id", "text"))
    results = [
        quality_rules.judge_quality(none), simhash.simhash_groups(spark, none, 3, 3),
        line_dedup.drop_lines(none, line_dedup.repeated_lines(spark, none)),
        decontamination.find_items(index, spark.createDataFrame([(1, "x")], "item_id long, text string")),
        licenses.scan_licenses(none), mixing.mix_sources(spark, none, F.array("source"), F.length("text"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_queries_cover_every_document(spark, sf001):
    wanted = {r.doc_id for r in read_table(spark, sf001, "documents").select("doc_id").collect()}
    for query in (queries.document_quality, queries.near_copies, queries.benchmark_passages, queries.shared_lines,
                  queries.document_licenses, queries.document_likelihood, queries.source_mix):
        got = [r.doc_id for r in query(spark, sf001).select("doc_id").collect()]
        assert len(got) == len(wanted) and set(got) == wanted, query.__name__
