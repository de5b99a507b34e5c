"""The corpus pipeline and the training samples of its classifier, on tables with odd rows."""

import random
from collections import Counter

import corpus_pipeline
from adlens.llm.labels import training_rows

DOCUMENTS = "doc_id bigint, text string, lang string, source string, key string"
LABELS = "doc_id bigint, quality int, toxic int"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(words))


def test_each_row_is_judged_by_itself(spark, tmp_path):
    # Invented texts: those of few words are bad.
    own, shared, unnamed = prose(1, 90), prose(2, 80), prose(3, 70)
    near = own.replace(own.split()[40], "changed", 1)
    rows = [
        (1, own, "en"), (1, own, "en"), (2, own, "en"), (3, near, None),  # a repeated row, a copy and a near copy
        (4, shared, "en"), (4, "too short", "en"), (4, prose(5, 60), "en"),  # three texts with one id
        (None, unnamed, None), (None, unnamed, None), (None, "two words", None), (None, prose(6, 50), "en"),
        (7, None, None), (8, "", "en"), (0, near + " end", "en"),
    ]
    table = spark.createDataFrame([(i, t, lang, "s", "clash") for i, t, lang in rows], DOCUMENTS)
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(4, 1, 0), (1, 1, 0)], LABELS).write.parquet(f"{tmp_path}/labels.parquet")

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        assert docs.columns == table.columns
    kept = Counter((r.doc_id, r.text) for r in docs.collect())
    assert kept == Counter([(0, near + " end"), (4, shared), (4, prose(5, 60)), (None, unnamed), (None, prose(6, 50))])

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in packed if r.start == 0) == Counter(i for i, _ in kept)


def test_pipeline_of_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABELS).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_long_texts_are_learnt_from(spark):
    # Invented texts; the first one holds 300,000 characters and another is a repeated row.
    texts = {i: f"text {i}" for i in range(40)} | {1: "long " * 60_000}
    rows = [(i, t, None, None, None) for i, t in [*texts.items(), (2, texts[2]), (50, None)]]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([(i, i % 2, 0) for i in [*texts, 50]], LABELS)
    sample = lambda **bounds: [r.text for r in training_rows(docs, labels, "quality", 100, "doc_id", "text", **bounds).collect()]
    found = sample()
    assert texts[1] in found and len(found) == len(set(found)) > 25
    assert sorted(sample(characters=299_999)) == sorted(set(found) - {texts[1]})
