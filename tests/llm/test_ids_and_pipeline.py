"""Ids above 2**53 beside nulls, very long white space, and the whole pipeline, on made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerotrail.llm import decontaminate, packing, pii, simhash, token_counts
from aerotrail.llm.encoding import encoder, read_vocabulary

BIG = [2**60 + 1, 2**60 + 3, None]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def docs(spark):
    item = "one rare sentence of words that only this benchmark holds"
    rows = [(i, f"{item} and mail a{k}@example.com {k}", "en", "s", 1) for k, i in enumerate(BIG)]
    return spark.createDataFrame(rows, SCHEMA).coalesce(1), spark.createDataFrame([(2**60 + 5, item), (None, item)], "item_id long, text string")


def test_ids_stay_exact_beside_a_null(docs):
    docs, benchmark = docs
    for result in (pii.personal_data(docs), token_counts.count_section_tokens(docs), simhash.fingerprints(docs)):
        assert {r["doc_id"] for r in result.collect()} == set(BIG)
    assert {i for r in packing.pack_tokens(docs).collect() for i in r["doc_ids"]} == set(BIG)
    found = decontaminate.find_passages(docs, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(d, i) for d in BIG for i in (2**60 + 5, None)}


@pytest.mark.parametrize("run", [" ", "\n", "\r\n", "\t ", "x"])
def test_a_million_equal_characters_encode(run):
    coder = encoder(read_vocabulary())
    text = "before" + run * (1_000_000 // len(run)) + "after words"
    ids = coder.encode(text)
    assert coder.encoding.decode_bytes(ids.tolist()).decode() == text
    short = "a  b\n\n c" * 5000
    assert np.array_equal(coder.encode(short), coder.encoding.encode_ordinary(short))


def test_rows_are_kept_by_their_own_text(spark):
    item = "a passage of the benchmark with more than a few words"
    rows = [(None, item), (None, "something else altogether that is clean"), (7, item + " again"), (7, "a clean text under the same id"), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r["text"] for r in decontaminate.without_passages(docs, benchmark).collect()} == {rows[1][1], rows[3][1], None}
    copies = docs.union(docs).union(spark.createDataFrame([(3, rows[3][1])], "doc_id long, text string"))
    kept = [(r["doc_id"], r["text"]) for r in simhash.one_of_each_group(copies).collect()]
    assert sorted(kept, key=str) == sorted([*rows[:3], (3, rows[3][1]), rows[4]], key=str)


def test_pipeline_drops_what_each_stage_is_for(spark, tmp_path):
    rng = random.Random(4)
    syllables = ["ta", "ri", "mo", "len", "sa", "ko"]

    def prose(n):
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n)) + "."

    item = prose(30)
    good = [(i, prose(rng.randint(60, 200))) for i in range(300)]
    junk = [(1000 + i, "$$$ ### " * rng.randint(30, 90)) for i in range(150)]
    copies = [(2000 + i, good[i][1]) for i in range(20)]
    leaks = [(3000 + i, f"{prose(40)} {item} {prose(40)}") for i in range(10)]
    odd = [(None, prose(90)), (4001, " \n" * 300_000), (4002, None), (4003, "")]
    rows = [(i, t, "en", "one source, so that the mix takes all", len(t or "")) for i, t in [*good, *junk, *copies, *leaks, *odd]]
    tables = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tables}/documents.parquet")
    labels = [(i, 1, 0) for i, _ in good[:200]] + [(i, 0, 0) for i, _ in junk[:100]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    packed = {r["d"] for r in corpus_pipeline.run(spark, tables).select(F.explode("doc_ids").alias("d")).collect()}
    assert {i for i, _ in good} - packed == set() and None in packed
    assert not packed & {i for i, _ in [*junk, *copies, *leaks]}


def test_pipeline_of_empty_tables(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
