import os

from pyspark.sql import functions as F

from tasador.llm import language_id
from tasador.llm.language_id import identify_language, train


def test_held_out_texts_get_their_language(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_language(docs.where(held), train(docs.where(~held))).join(docs, "doc_id")
    right = F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
    n, accuracy, reliable, kept = found.where("n_chars > 20").select(
        F.count("*"), right, F.avg(F.when(~F.col("rejected"), (F.col("lang") == F.col("lang_pred")).cast("int"))),
        F.avg((~F.col("rejected")).cast("int"))).first()
    assert n > 250 and accuracy > 0.97 and reliable > 0.98 and kept > 0.9


def test_copies_take_no_places_from_other_texts(spark, monkeypatch):
    monkeypatch.setattr(language_id, "fit", lambda rows: rows)
    numbers = spark.range(400 * 20).select((F.col("id") % 400).alias("i"))
    texts = numbers.select(F.translate(F.col("i").cast("string"), "0123456789", "abcdefghij").alias("text"), F.lit("en").alias("lang"))
    rows = train(texts.where("length(text) = 3"))
    assert len(rows) == len({r[1].tobytes() for r in rows}) == language_id.SAMPLE


def test_odd_texts(spark):
    known = spark.createDataFrame([("la casa es de la señora", "es"), ("the house is there", "en"), (None, "en"), ("x", None)] * 9,
                                  "text string, lang string")
    model = train(known)
    rows = [(1, None), (2, ""), (3, "12 !!"), (4, "a"), (5, "the " * 50000), (None, "the house"), (4, "casa"), (6, "中")]
    df = spark.createDataFrame(rows, "doc_id int, text string").selectExpr("*", "'x' as lang_pred", "1 as score")
    got = sorted(((r[0], r[1]) for r in identify_language(df, model).collect()), key=str)
    assert [p for i, p in got if i in (1, 2, 3)] == ["und"] * 3
    assert (5, "en") in got and (None, "en") in got and (4, "es") in got and len(got) == len(rows)
    assert all(0 <= r["score"] <= 1 for r in identify_language(df, model).collect())


def test_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert train(none) is None
    assert identify_language(none, None).count() == 0
