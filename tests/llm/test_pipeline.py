"""Each stage of the corpus pipeline, and the whole of it, on documents made up for the test."""

import random

import pytest

import corpus_pipeline


def words(seed, n):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(3000)], k=n))


@pytest.fixture()
def folder(spark, tmp_path):
    item = words(900, 25)
    rows = [(k, words(k, 60), "ab"[k % 2]) for k in range(40)]
    rows += [(None, words(500, 60), "a"), (None, None, None), (50, "", "b"), (51, words(3, 60), "a"), (3, words(3, 60), "b")]
    rows += [(60, f"{words(60, 30)} {item} {words(61, 30)}", "a"), (None, f"{words(62, 30)} {item}", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    docs.selectExpr("*", "'en' as lang", "char_length(text) as n_chars").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, 0) for k in range(0, 40, 2)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def kept(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_stages_decide_for_documents_with_and_without_ids(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    everything = kept(docs)
    stages = dict(corpus_pipeline.STAGES)
    assert all(stage(spark, docs.limit(0), folder).count() == 0 for stage in stages.values())
    unlabelled = str(folder) + "/none"
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{unlabelled}/labels.parquet")
    assert kept(stages["quality classifier"](spark, docs, unlabelled)) == everything
    assert set(kept(stages["quality classifier"](spark, docs, folder))) <= set(everything)
    assert kept(stages["near duplicates"](spark, docs, folder)) == [row for row in everything if row[0] != 51]
    clean = stages["decontamination"](spark, docs, folder)
    assert kept(clean) == [row for row in everything if words(900, 25) not in (row[1] or "")] and clean.columns == docs.columns
    mixed = kept(stages["source mix"](spark, docs, folder))
    assert set(mixed) <= set(everything) and any(row[0] is None for row in mixed) and len(mixed) > len(set(mixed))
    shards = stages["sharding"](spark, docs, folder).collect()
    assert len(shards) == len(everything) and {r["shard"] for r in shards} == set(range(24))


def test_dropping_a_few_documents_moves_no_texts(spark, folder, capsys):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("near duplicates", "decontamination"):
        stages[name](spark, docs, folder).explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_whole_pipeline(spark, folder):
    out = corpus_pipeline.run(spark, folder).collect()
    assert out and 60 not in {r["doc_id"] for r in out} and 51 not in {r["doc_id"] for r in out}
