"""Each stage of the corpus pipeline on what the one before kept."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barlake.llm import budget_mix, weighted_minhash
from barlake.llm.common import stored, with_verdicts


@pytest.fixture(scope="module")
def results(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    # Rows delivered twice, and a text whose language can't be told.
    extra = docs.limit(5).union(docs.limit(1).withColumn("text", F.lit("12 34")).withColumn("doc_id", F.lit(-1).cast("long")))
    docs = stored(docs.union(extra), "input")
    found = [docs]
    for _, stage in corpus_pipeline.STAGES:
        found.append(stored(stage(spark, found[-1], tables), "result"))
    return found


def test_stages_keep_the_columns_of_documents(results):
    assert all(r.columns == results[0].columns for r in results[:-1])


def test_only_unknown_languages_go(results):
    before, after = (Counter(r.doc_id for r in t.collect()) for t in results[:2])
    assert -1 in before and -1 not in after
    with_letters = results[0].filter(F.col("text").rlike(r"\p{L}")).count()
    assert sum(after.values()) >= 0.97 * with_letters


def test_one_row_of_each_text_stays(results):
    before, after = ([(r.text or "", r.doc_id) for r in t.collect()] for t in results[1:3])
    assert sorted(after) == sorted({t: max(i for u, i in before if u == t) for t, _ in before}.items())


def test_one_document_of_each_class_stays(results):
    classes = weighted_minhash.near_duplicates(results[2]).collect()
    assert sorted(r.doc_id for r in results[3].collect()) == sorted({r.class_id for r in classes})


def test_documents_are_repeated_as_the_mix_says(results):
    mix = {r.doc_id: r.repeats for r in budget_mix.mix_sources(results[3]).collect() if r.repeats}
    assert Counter(r.doc_id for r in results[4].collect()) == mix


def test_every_document_is_packed_whole(results):
    pieces = results[5].filter("piece = 0").groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in pieces} == Counter(r.doc_id for r in results[4].collect())


def test_stages_take_empty_tables(spark, results):
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, results[0].filter("false"), "").collect() == []


def test_verdicts_of_any_number_of_keys(spark):
    rows = spark.range(20_000).select((F.col("id") % 5000).alias("key"), F.lit("x").alias("one_stays"))
    verdicts = spark.range(0, 5000, 2).select(F.col("id").alias("k"), (F.col("id") % 4 == 0).alias("one_stays"))
    kept = with_verdicts(rows, {"k": rows["key"]}, verdicts)
    assert kept.columns == rows.columns
    count = {r.key: r["count"] for r in kept.groupBy("key").count().collect()}
    assert count == {k: 1 if k % 4 == 0 else 4 for k in range(5000) if k % 4 != 2}
