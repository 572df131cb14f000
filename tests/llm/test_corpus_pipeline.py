"""What the stages of the corpus pipeline keep and drop."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Made-up texts in languages that the stored documents don't have.
FOREIGN = [
    "Вчера вечером мы долго гуляли по набережной и говорили о том, как изменился город за последние годы.",
    "昨天晚上我们沿着河边散步，谈论这座城市这些年来的变化。孩子们在院子里玩耍，老人们坐在长椅上看报纸。",
    "Wczoraj wieczorem długo spacerowaliśmy wzdłuż rzeki i rozmawialiśmy o tym, jak zmieniło się miasto.",
    "Eilen illalla kävelimme pitkään joen rannalla ja puhuimme siitä, miten kaupunki on muuttunut viime vuosina.",
    "Dün akşam nehir kıyısında uzun süre yürüdük ve şehrin son yıllarda nasıl değiştiğini konuştuk.",
]


@pytest.fixture(scope="module")
def stored(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")


def test_foreign_texts_go_and_short_ones_in_known_languages_stay(spark, stored):
    foreign = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(FOREIGN)], stored.schema)
    words = F.filter(F.split("text", r"\s+"), lambda w: w != "")
    short = stored.where((F.size(words) >= 20) & (F.col("doc_id") % 3 == 0)).select(
        (F.col("doc_id") + 1_000_000).alias("doc_id"), F.array_join(F.slice(words, 10, 5), " ").alias("text"), F.lit(None).cast("string").alias("lang")
    )
    found = corpus_pipeline.known_language(spark, stored.union(foreign).union(short), "")
    assert found.where("doc_id < 0").isEmpty()
    assert found.where("doc_id >= 1000000").count() >= 0.98 * short.count()
    assert found.where("doc_id BETWEEN 0 AND 999999").count() >= 0.995 * stored.count()


def test_one_row_of_each_group_stays_with_repeated_and_null_ids(spark):
    # Made-up texts: three groups, one with a repeated row, one with null ids only, one with both kinds of id.
    texts = ["the quick brown fox jumps over it", "nothing but rain was seen all week", "seven ships left the old harbour"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (5, texts[2]), (4, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, found), key=lambda row: row[1]) == sorted([(1, texts[0]), (None, texts[1]), (4, texts[2])], key=lambda row: row[1])


def test_lines_are_cut_row_by_row_with_repeated_and_null_ids(spark):
    # Made-up texts: one line is in all of them.
    shared = "this line stands in every one of them"
    rows = [(i, f"{shared}\nonly in number {n}", None) for n, i in enumerate([1, 1, None, None, 2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long").repartition(2)
    texts = [row["text"] for row in corpus_pipeline.unrepeated_lines(spark, docs, "").collect()]
    assert sorted(text.split("\n")[-1] for text in texts) == [f"only in number {n}" for n in range(5)]
    assert sum(shared in text for text in texts) == 1


def test_all_stages_run_over_stored_documents(spark, data_root):
    found = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    stored = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert found.columns == [*stored.columns, "token_ids"]
    assert 0.5 * stored.count() < found.count() < stored.count() and found.where("size(token_ids) = 0").isEmpty()
    assert found.select("doc_id").distinct().count() == found.count()
