import corpus_pipeline
from docketry.llm.corpus import read_corpus
from docketry.sources.scratch import checkpoint_to_parquet
from tests.llm.support import to_multiset, fraction_true, words


def run_pipeline_stages(spark, docs, data_dir) -> list:
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            checkpoint_to_parquet(
                stage(spark, results[-1] if results else docs, data_dir)
            )
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [result.collect() for result in results]


def test_every_stage_takes_effect(spark, data_dir, corpus):
    docs = read_corpus(spark, data_dir, "documents")
    filtered, deduplicated, redacted, mixed, encoded = run_pipeline_stages(
        spark, docs, data_dir
    )
    retained_ids = {doc.doc_id for doc in filtered}
    assert (
        fraction_true(
            (doc.doc_id in retained_ids) == doc.quality
            for doc in corpus
            if doc.quality is not None
        )
        > 0.98
    )
    assert set(deduplicated) < set(filtered) and len(
        {doc.text for doc in deduplicated}
    ) == len(deduplicated)
    assert len(redacted) == len(deduplicated) and not any(
        "example.com" in doc.text for doc in redacted
    )
    assert all(doc.n_chars == len(doc.text) for doc in redacted)
    word_counts = [
        sum(len(words(doc.text)) for doc in docs) for docs in (mixed, redacted)
    ]
    assert set(mixed) <= set(redacted) and 1.45 < word_counts[0] / word_counts[1] < 1.55
    assert to_multiset(doc[:1] for doc in encoded) == to_multiset(
        doc[:1] for doc in mixed
    )
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(encoded)


def test_handles_edge_case_rows(spark, odd_docs, data_dir):
    *_, mixed, encoded = run_pipeline_stages(spark, odd_docs, data_dir)
    assert len(encoded) == len(mixed) > 0


def test_empty_table(spark, no_docs, data_dir):
    assert run_pipeline_stages(spark, no_docs, data_dir) == [[]] * 5
