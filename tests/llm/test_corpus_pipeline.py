"""Stages of the corpus pipeline."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import mixing
from tarmac.llm.words import word_count


def test_mix_keeps_rows_without_id(spark):
    rows = [(None, "a b c", "x"), (None, "a b c", "x"), (None, "d e", "y"), (None, "f", None), (None, "", "y"),
            (1, "g h i", "x"), (1, "j k", "z"), (2, "l m n o", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(spark, docs, F.array("source"), word_count(F.col("text"))).collect()
    got = corpus_pipeline.mix_to_weights(spark, docs, "").collect()
    assert any(r.doc_id is None for r in got)
    assert Counter((r.doc_id, r.source, len(r.text.split()), r.copies) for r in got) == Counter(
        (r.doc_id, r.sources[0], r["size"], r.copies) for r in mixed if r.copies)


def test_mix_leaves_texts_where_they_are(spark):
    docs = spark.range(40000).select(
        F.xxhash64("id").alias("doc_id"), F.lit("some text").alias("text"), F.concat(F.lit("s"), F.col("id") % 3).alias("source"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
        plan = mixed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


EXTRA = "doc_id long, text string, source string, n_chars long, n_lines int, n_dropped int, copies int, _id int, size int, _n int, component_id int"


def test_stages_change_what_they_should_and_keep_other_columns(spark, scratch):
    """Made-up texts: a shared line, a copy, a benchmark passage and rows without id or text."""
    prose = [" ".join(f"w{i}x{j}" for j in range(40)) for i in range(4)]
    line = "a line that two texts share"
    passage = " ".join(f"item{i}" for i in range(12))
    texts = {1: f"{line}\n{prose[0]}", 2: f"{prose[1]}\n{line}", 3: prose[2], 4: prose[2], 5: f"{prose[3]} {passage}",
             6: None, None: prose[2]}
    rows = [(i, t, "s", len(t or ""), *range(7)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, EXTRA)
    spark.createDataFrame([("q1", passage), (None, None)], "item_id string, text string").write.parquet(
        f"{scratch}/benchmark.parquet")

    def after(stage):
        result = stage(spark, docs, scratch)
        assert [c for c in result.columns if c != "copies"] == [c for c in docs.columns if c != "copies"]
        return {r.doc_id: r for r in result.collect()}

    lines = after(corpus_pipeline.drop_repeated_lines)
    assert {i: r.text for i, r in lines.items()} == texts | {2: prose[1], 4: ""}
    assert lines[2].n_chars == len(prose[1]) and tuple(lines[2])[4:] == tuple(range(7))
    assert set(after(corpus_pipeline.drop_near_copies)) == set(texts) - {4}
    assert set(after(corpus_pipeline.drop_benchmark_passages)) == set(texts) - {5}
    mixed = after(corpus_pipeline.mix_to_weights)
    assert mixed[3].text == prose[2] and mixed[3].size == 4 and mixed[3].copies in (1, 2)
