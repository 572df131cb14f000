"""Texts of over a million characters are judged as their parts are."""

from pyspark.sql import functions as F

from dockstat.llm import language


def test_joined_texts_keep_their_language_and_score(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    joined = docs.where("lang IS NOT NULL AND text IS NOT NULL").groupBy("lang").agg(F.array_join(F.collect_list("text"), "\n").alias("text"))
    long = joined.select((-F.xxhash64("lang")).alias("doc_id"), F.repeat(F.concat("text", F.lit("\n")), 4).alias("text"), "lang")
    found = language.identified(docs.union(long).withColumn("_found", F.lit(1)), F.length("text") < 200_000).where("length(text) > 1000000").collect()
    assert len(found) >= 2
    for row in found:
        assert row["lang_pred"] == row["lang"] and row["score"] > 0.75 and row["_found"] == 1
