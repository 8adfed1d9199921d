"""Stages of the corpus pipeline on documents with null and repeated ids."""

import corpus_pipeline

SCHEMA = "doc_id long, text string"


def test_one_of_copies_with_null_and_repeated_ids(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcd")
    rows = [(None, a), (None, b), (1, c), (1, c), (2, c), (None, c), (3, d), (3, a + " " + b)]
    kept = corpus_pipeline.keep_one_of_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert sorted(map(str, kept)) == sorted(
        map(str, spark.createDataFrame([(None, a), (None, b), (1, c), (3, d), (3, a + " " + b)], SCHEMA).collect())
    )


def test_choosing_copies_collects_no_table_of_documents(spark):
    kept = corpus_pipeline.keep_one_of_copies(spark, spark.createDataFrame([(1, "a b c"), (2, "a b c")], SCHEMA), "")
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert [r["doc_id"] for r in kept.collect()] == [1]


def test_leaks_with_null_and_repeated_ids(spark, scratch_dir):
    # A made-up question.
    item = "A farmer sells 12 apples to Anna and keeps 30 apples for the winter, how many apples did the farmer pick?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(None, item), (None, "clean"), (1, item), (1, "also clean")], SCHEMA)
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch_dir).collect()
    assert sorted(r["text"] for r in kept) == ["also clean", "clean"]


WORDS = {
    "en": "the thing with that other thing is there and we think of them",
    "de": "der nicht die schule und das haus ist nach oben gegangen",
    "xx": "zqx wvk qjz kkq vvz xqq jjw zzv wqk qxv",
}
TABLE = (
    "doc_id long, text string, lang string, source string, row_key string, row_key_ string, language int, _found int, "
    "n_lines int, n_dropped int, hits int, doc int, id int, class_id int, size int, hash int"
)


def made_up_corpus(spark, rows):
    """Rows of (doc_id, text, lang) with columns whose names the stages use themselves."""
    extra = ("a", "b", *range(10))
    return spark.createDataFrame([(i, text, lang, "src", *extra) for i, text, lang in rows], TABLE)


def test_unwanted_languages_go(spark):
    rows = [(i, WORDS[lang] * (1 + i % 3), lang) for i, lang in enumerate(["en", "de", "xx"] * 20)]
    rows += [(100, WORDS["xx"] * 4, None), (101, WORDS["en"] * 4, None), (102, None, "en"), (103, "", "en"), (104, "12 !", "en")]
    docs = made_up_corpus(spark, rows)
    kept = corpus_pipeline.keep_wanted_languages(spark, docs, "")
    assert {r.doc_id for r in kept.collect()} == {i for i, _, lang in rows if i < 100 and lang != "xx"} | {101}
    assert kept.columns == docs.columns


def test_repeated_lines_stay_once(spark):
    docs = made_up_corpus(spark, [(i, f"Shared line\nown {i}", "en") for i in range(12)] + [(50, None, "en")])
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.schema == docs.schema
    rows = {r.doc_id: r for r in kept.collect()}
    assert rows[0].text == "Shared line\nown 0" and rows[50].text == ""
    assert all(rows[i].text == f"own {i}" for i in range(1, 12))
    assert {(r.n_lines, r.n_dropped) for r in rows.values()} == {(2, 3)}


def test_all_stages_on_clashing_names_and_empty_tables(spark, scratch_dir):
    # A made-up question.
    item = "A farmer sells 12 apples to Anna and keeps 30 apples for the winter, how many apples did the farmer pick?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    texts = [" ".join(f"{word}{i * k % 7}" for k, word in enumerate(WORDS["en"].split() * 3)) for i in range(8)]
    rows = [(i, text, "en") for i, text in enumerate([*texts, texts[3], f"{WORDS['en']} {item} {WORDS['en']}"])]
    docs = made_up_corpus(spark, [*rows, (None, None, None), (None, "", None)])
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    mixed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in mixed.collect()} <= set(range(8)) and mixed.count() >= 7
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), scratch_dir).count() == 0
