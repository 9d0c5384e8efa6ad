import os

import corpus_pipeline
from corpus import documents
from pyspark.sql import functions as F


def test_stages_keep_columns_and_pack_what_is_left(spark, tmp_path):
    words = [f"w{i}" for i in range(4000)]
    texts = [" ".join(words[i * 40 : i * 40 + 40]) for i in range(60)]
    texts += [texts[0], texts[1] + " extra", None, "123", "lead " + " ".join(words[3000:3012]) + " tail"]
    docs = documents(spark, texts).withColumn("lang", F.lit("en"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, " ".join(words[3000:3012]))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
    packed = corpus_pipeline.run(spark, str(tmp_path))
    left = {row.doc_id for row in packed.select("doc_id").distinct().collect()}
    assert left >= set(range(2, 60)) and not left & {60, 62, 63, 64} and 0 in left


def test_one_row_of_each_near_duplicate_group_stays(spark):
    words = [f"w{i}" for i in range(900)]
    docs = documents(spark, [" ".join(words[i * 90 : i * 90 + 90]) for i in range(10)])
    other = docs.where("doc_id = 3").withColumn("text", F.lit("another text with an id that is taken"))
    left = corpus_pipeline.drop_near_duplicates(spark, docs.unionByName(docs).unionByName(other), "")
    assert sorted(row.doc_id for row in left.collect()) == [0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9]


def test_unlabelled_documents_stay_if_they_have_letters(spark):
    docs = documents(spark, ["A text.", None, "", "12 + 3", "日本語"]).withColumn("lang", F.lit(None).cast("string"))
    assert {row.doc_id for row in corpus_pipeline.keep_languages(spark, docs, "").collect()} == {0, 4}


def test_documents_without_ids_stay_unless_they_are_copies(spark):
    docs = spark.createDataFrame([(None, "one text"), (None, "one text"), (None, "two words more"), (4, "two words more")], "doc_id bigint, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert {tuple(row) for row in left} == {(None, "one text"), (4, "two words more")} and len(left) == 2


def test_pipeline_over_a_snapshot(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    packed = corpus_pipeline.run(spark, folder)
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert 0 < packed.count() and used.agg(F.max("n")).first()[0] <= 2048
