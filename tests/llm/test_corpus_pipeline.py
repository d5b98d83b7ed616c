"""Every stage of the corpus pipeline over odd rows, and the whole of it. Texts are made up."""

from collections import Counter

import pytest

from pyspark.sql import functions as F

import corpus_pipeline as cp


def _text(seed, n=120):
    return ". ".join(" ".join(f"wort{(seed * 7919 + i * 104729) % 9973}" for i in range(k, k + 8)) for k in range(0, n, 8)) + "."


@pytest.fixture(scope="module")
def docs(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    benchmark = " ".join(f"frage{i}" for i in range(12))
    rows = [(i, _text(i), "de", "web" if i % 3 else None, 1) for i in range(60)]
    rows += [(60, _text(5) + " neu", "de", "web", 1), (61, _text(5), "de", "web", 1), (5, _text(5), "de", "web", 1)]
    rows += [(62, _text(99) + " " + benchmark.upper() + ".", None, "web", 1), (63, None, None, None, None), (64, "", "de", "web", 0), (65, "$$$ ### " * 200, "de", "web", 1), (None, _text(77), "de", "web", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _key int").withColumn("shard", F.col("_key") + 5).withColumn("n_words", F.lit("x")).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("a", benchmark), (None, None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_stages_decide_and_keep_the_columns(spark, docs):
    table = spark.read.parquet(f"{docs}/documents.parquet")
    everything = _ids(table)
    for name, stage in cp.STAGES[:-1]:
        kept = stage(spark, table, docs)
        assert kept.columns == table.columns, name
        assert kept.exceptAll(table.union(table)).isEmpty(), name  # rows are passed on unchanged
    good = _ids(cp.good_documents(spark, table, docs))
    assert 65 not in good and set(range(60)) <= set(good)
    assert everything - _ids(cp.distinct_documents(spark, table, docs)) == Counter({60: 1, 61: 1, 5: 1})
    assert everything - _ids(cp.uncontaminated_documents(spark, table, docs)) == Counter({62: 1})
    mixed = _ids(cp.mixed_documents(spark, table, docs))
    assert set(mixed) <= set(everything) and len(mixed) > 30


def test_repeated_rows_are_mixed_one_by_one(spark, docs):
    rows = [(1, _text(1), "de", "web")] * 40 + [(2, _text(2), "de", "web")] * 20
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    assert 80 <= cp.mixed_documents(spark, table, docs).count() <= 100  # the mix makes one and a half times the corpus


def test_all_stages(spark, docs):
    found = cp.run(spark, docs)
    ids = set(_ids(found))
    assert ids and not ids & {60, 61, 62, 65}
    shards = [r["count"] for r in found.groupBy("shard").count().collect()]
    assert max(shards) - min(shards) <= 1


def test_stages_over_an_empty_table(spark, docs):
    table = spark.read.parquet(f"{docs}/documents.parquet").limit(0)
    for name, stage in cp.STAGES:
        assert stage(spark, table, docs).count() == 0, name
