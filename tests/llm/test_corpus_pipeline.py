"""End-to-end pipeline tests on a corpus seeded with known cases. All PII is synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfgate.llm import bpe
from shelfgate.session import run_concurrently, create_small_df
from tests.comparison import to_multiset
from tests.llm import corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    insulting,
    prose,
    collect_by_key,
)

CLEAN_TEXTS = {key: prose(key) for key in range(100)} | {100: prose(100, 20_000)}
REJECTED_TEXTS = [
    *map(insulting, range(200, 260)),
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1].upper(),
    CLEAN_TEXTS[100] + " and a word",
    "buy now " * 100,
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory, tokenizer_dir):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        *CLEAN_TEXTS.values(),
        f"{prose(101)} mail sam@home.example",
        *REJECTED_TEXTS,
    ]
    docs = make_documents(spark, texts)
    docs.union(docs.limit(5)).write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id > 101)) for doc_id in range(150)]
    create_small_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_pipeline_drops_bad_documents_and_preserves_clean_ones(spark, corpus, tmp_path):
    chunks_df = bpe.decode(corpus_pipeline.run(spark, corpus, str(tmp_path)))
    decoded_texts = {}
    for chunk in chunks_df.orderBy("doc_offset").collect():
        decoded_texts[chunk.doc_id] = (
            decoded_texts.get(chunk.doc_id, "") + chunk.decoded
        )
    assert decoded_texts == CLEAN_TEXTS | {101: f"{prose(101)} mail [EMAIL]"}
    redacted = collect_by_key(spark.read.parquet(f"{tmp_path}/pii.parquet"))
    assert all(row["n_chars"] == len(row["text"]) for row in redacted.values())


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark, corpus):
    null_rows_df = create_small_df(spark, [(None,) * 5] * 2, corpora.DOCUMENTS_DDL)
    base_df = make_documents(spark, [*EDGE_CASE_TEXTS, prose(0)]).union(null_rows_df)
    docs = corpora.with_clashing_columns(
        base_df, "kept", "is_toxic", "pii_spans", "cluster"
    )
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    *filtered_dfs, packed_df = run_concurrently(
        spark, (lambda s=s: s(spark, docs, corpus) for s in stages)
    )
    assert all(df.dtypes == docs.dtypes for df in filtered_dfs)
    counts = [
        to_multiset(df.select("kept", "is_toxic", "pii_spans")) for df in filtered_dfs
    ]
    assert counts == [
        Counter({("mine",) * 3: row_count}) for row_count in (1, 14, 9, 14)
    ]
    assert packed_df.count() == 14


def test_stages_handle_empty_input(spark, corpus):
    empty_df = make_documents(spark, [])
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    results = run_concurrently(
        spark, (lambda s=s: s(spark, empty_df, corpus).collect() for s in stages)
    )
    assert results == [[]] * len(stages)
