import os
import random
import zlib

from corpus import documents, empty
from coursepulse.llm.language import held_out, language_of, run_identify, train
from pyspark.sql import functions as F

# Made-up word lists of two languages that share some letters.
WORDS = {"aa": ["taka", "mika", "kato", "nami", "kita"], "bb": ["strelm", "brunz", "grelt", "stron", "zelm"]}


def corpus(spark):
    made = random.Random(1)
    rows = [(i, " ".join(made.choices(WORDS[lang], k=12)), lang) for i in range(200) for lang in WORDS]
    return spark.createDataFrame([*rows, (900, None, "aa"), (901, "taka", None)], "doc_id bigint, text string, lang string")


def predictions(df, model):
    return [tuple(row[0]) for row in df.select(language_of(F.col("text"), model)).collect()]


def test_known_words_and_unseen_ones(spark):
    model = train(corpus(spark))
    texts = ["Taka kita!", "strelm", "takami namika", "grunz brelm", None, "", "½ ² 12 %", "taka " * 50_000]
    found = predictions(documents(spark, texts), model)
    assert [lang for lang, _ in found] == ["aa", "bb", "aa", "bb", "und", "und", "und", "aa"]
    assert all(0 <= score <= 1 for _, score in found) and [score for lang, score in found if lang == "und"] == [0, 0, 0]


def test_a_bounded_sample_is_enough(spark):
    model = train(corpus(spark), max_documents=40)
    rows = corpus(spark).dropna()
    right = [a == b[0] for a, b in zip([row.lang for row in rows.collect()], predictions(rows, model))]
    assert sum(right) / len(right) > 0.95


def test_a_rare_language_is_learnt_among_many_texts(spark):
    made = random.Random(2)
    common = [(" ".join(made.choices("abcdefghij", k=4)).replace(" ", "") + f" {i:x}".translate(str.maketrans("0123456789", "ghijklmnop")), "aa") for i in range(100_000)]
    rare = [(" ".join(made.choices(WORDS["bb"], k=6)), "bb") for _ in range(20)]
    copies = [("one text many times over", "cc")] * 30_000
    model = train(spark.createDataFrame(common + rare + copies, "text string, lang string"), max_documents=600)
    assert model.languages == ["aa", "bb", "cc"]
    assert [lang for lang, _ in predictions(documents(spark, ["strelm brunz", "one text"]), model)] == ["bb", "cc"]


def test_held_out_rows_are_never_learnt_from(spark, tmp_path):
    rows = corpus(spark).withColumn("source", F.lit("x"))
    hidden = held_out(F.col("doc_id"))
    changed = rows.withColumns({"lang": F.when(hidden, "zz").otherwise(F.col("lang")), "source": F.when(hidden, "other").otherwise("x")})
    found = []
    for name, table in (("a", rows), ("b", changed)):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found.append(sorted(map(tuple, run_identify(spark, f"{tmp_path}/{name}").collect())))
    assert found[0] == found[1]
    assert all(row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 0) for row in found[0])


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {row.doc_id: row.lang for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = [row for row in run_identify(spark, folder).collect() if row.held_out and truth[row.doc_id]]
    assert sum(row.lang_pred == truth[row.doc_id] for row in rows) > 0.97 * len(rows)


def test_no_labelled_rows(spark):
    model = train(empty(spark))
    assert {lang for lang, _ in predictions(documents(spark), model)} == {"und"}
    assert predictions(empty(spark), train(corpus(spark))) == []
