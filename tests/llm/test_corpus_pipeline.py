from corpus_pipeline import STAGES, keep_known_languages, run
from clientele.llm.decontamination import mark_benchmark_words
from clientele.llm.similarity_join import group_similar


def test_each_stage_keeps_whole_rows_and_takes_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    given = {tuple(r) for r in docs.collect()}
    sizes = [docs.count()]
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        rows = docs.collect()
        assert {tuple(r) for r in rows} <= given
        sizes.append(len(rows))
        docs = spark.createDataFrame(rows, docs.schema)
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > sizes[4] > 0.4 * sizes[0]
    assert all(r.component_id == r.doc_id for r in group_similar(docs).collect())
    assert docs.count() == docs.select("doc_id").distinct().count()
    marked = mark_benchmark_words(docs, spark.read.parquet(f"{odd}/benchmark.parquet"))
    assert marked.where("size(places) > 0").count() == 0


def test_texts_stay_where_no_language_is_known(spark, make_docs):
    docs = make_docs(["some words", None, "", "12 - 7 !", "слова", "日本"])
    assert sorted(r.doc_id for r in keep_known_languages(spark, docs, "").collect()) == [0, 4, 5]


def test_runs_end_to_end(spark, small):
    assert {"doc_id", "sequence_id", "offset"} <= set(run(spark, small).columns)
