from pyspark.sql import functions as F

import corpus_pipeline as pipeline


def test_stages_keep_clean_documents(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert len(pipeline.STAGES) == 5
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and 0.5 * docs.count() < kept.count() <= docs.count()
        assert kept.where(F.length("text") != F.col("n_chars")).count() == 0
    assert pipeline.run(spark, folder).agg(F.countDistinct("doc_id")).first()[0] > 0.6 * docs.count()


def test_odd_and_no_documents(spark, data_dir, documents, no_documents):
    folder = f"{data_dir}/sf0.001"
    for _, stage in pipeline.STAGES:
        assert stage(spark, no_documents, folder).count() == 0
        assert stage(spark, documents, folder).count() > 0


def test_rows_are_judged_each_when_ids_are_missing_or_shared(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    item = spark.read.parquet(f"{folder}/benchmark.parquet").where("size(split(text, ' ')) > 12").first().text
    clean = [" ".join(str((seed + 2) ** 5 * i % 9973) for i in range(80)) for seed in range(4)]  # made-up texts
    rows = [(None, clean[0]), (1, clean[1]), (1, clean[1]), (1, clean[2]), (None, clean[3]), (7, clean[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = pipeline.keep_one_of_near_duplicates(spark, docs, folder).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[1], rows[3], rows[5]], key=str)
    own = pipeline.keep_one_of_near_duplicates(spark, docs.withColumn("row_number", F.lit("own")), folder)
    assert own.columns == ["doc_id", "text", "row_number"] and {r.row_number for r in own.collect()} == {"own"}
    leaked = spark.createDataFrame([*rows, (None, item), (1, item)], docs.schema)
    kept = pipeline.drop_contaminated(spark, leaked, folder).collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows, key=str)
