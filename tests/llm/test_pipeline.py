import corpus_pipeline
from starkit.llm.corpus import read_table, stored


def test_each_stage_keeps_clean_documents_and_the_last_packs_them(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf001), "pipeline-test")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > 0.7 * sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_rows_without_id_stay(spark, corpus):
    docs = corpus([(None, "a"), (1, "b"), (2, "c")])
    assert [r.text for r in corpus_pipeline.without(docs, docs.filter("doc_id = 1 or doc_id is null")).collect()] == ["a", "c"]
