"""The corpus pipeline from end to end, on documents with odd rows and columns whose names the stages use themselves."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_runs_whole_and_keeps_columns(spark, sf001, workdir):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = docs.limit(3).withColumns({"text": F.lit(None).cast("string"), "source": F.lit(None).cast("string"), "doc_id": F.lit(None).cast("long")})
    docs = docs.unionByName(docs.limit(5)).unionByName(odd)  # some rows twice, some with nulls
    docs = docs.select("*", *(F.lit(1).alias(c) for c in ("rules", "row_number", "digest", "kept", "node", "part", "start", "taken", "size")))
    docs.write.parquet(f"{workdir}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").write.parquet(f"{workdir}/labels.parquet")
    left = spark.read.parquet(f"{workdir}/documents.parquet")
    for name, step in corpus_pipeline.STAGES[:-1]:
        before, left = left, step(spark, left, workdir)
        assert left.columns == before.columns, name
    packed = corpus_pipeline.run(spark, workdir)
    whole = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert whole.filter("n = 2048").count() >= whole.count() - 1 > 0


def test_pipeline_of_no_documents(spark, sf001, workdir):
    spark.read.parquet(f"{sf001}/documents.parquet").limit(0).write.parquet(f"{workdir}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").limit(0).write.parquet(f"{workdir}/labels.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0


def test_near_copies_leave_one_document(spark, workdir):
    """Made-up documents: two near copies, one of its own, and two without words."""
    from metrotrends.llm import jobs

    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join(words[:-1] + ["other"]), " ".join(reversed(words)), None, ""]
    spark.createDataFrame(list(enumerate(texts, 5)), "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    assert sorted(r.doc_id for r in jobs.without_near_copies(spark, workdir).collect()) == [5, 7, 8, 9]
