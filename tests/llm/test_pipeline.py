import corpus_pipeline


def test_rows_without_or_with_repeated_ids_are_judged_by_their_texts(spark):
    one, other, third = (" ".join(f"{c}{i}" for i in range(60)) for c in "abc")
    rows = [(5, one), (5, one), (5, other), (None, third), (None, third), (None, f"{one} end"), (7, f"{other} end"), (8, None)]
    left = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(5, one), (5, other), (None, third), (8, None)], key=str)


def test_documents_without_labels_stay_if_they_have_letters(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 ...", None), (3, None, None), (None, "ž", None)], "doc_id long, text string, lang string")
    assert {r.text for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {"some words", "ž"}


def test_mix_takes_documents_without_an_id_apart(spark):
    rows = [(None, f"{w} " * 50, "a") for w in "xyz"] + [(1, "q " * 50, "a")]
    mixed = corpus_pipeline.mixed_sources(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    assert {r.text for r in mixed.collect() if r.doc_id is None} == {r[1] for r in rows[:3]}
