"""Test the columns that the full-table queries derive from operator output.

All PII in this module is synthetic.
"""

import hashlib
import zlib

import pytest

from shelfgate.llm import queries
from shelfgate.llm.corpus import held_out
from shelfgate.session import create_small_df
from tests.comparison import to_multiset
from tests.llm.corpora import make_documents, insulting, prose, collect_by_key


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def corpus_of(tmp_path_factory):
    def write_corpus(**tables):
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, df in tables.items():
            df.write.parquet(f"{corpus_dir}/{name}.parquet")
        return str(corpus_dir)

    return write_corpus


def test_holds_out_one_fifth_of_ids_by_crc32(spark):
    ids = [*range(-20, 20), 2**63 - 1]
    split_df = make_documents(spark, [""] * 42, [*ids, None]).select(
        "doc_id", held_out()
    )
    expected = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in ids}
    assert dict(split_df.collect()) == expected | {None: False}


def test_held_out_labels_and_languages_do_not_leak_into_training(spark, corpus_of):
    docs = make_documents(
        spark, [(insulting if doc_id % 2 else prose)(doc_id) for doc_id in range(120)]
    )

    def run_queries(held_out_label):
        labelled_df = docs.withColumn("held", held_out()).selectExpr(
            "doc_id", "text", f"if(held, {held_out_label}, doc_id % 2) AS toxic"
        )
        language_df = labelled_df.selectExpr("doc_id", "text", "string(toxic) AS lang")
        corpus_dir = corpus_of(documents=language_df, labels=labelled_df.drop("text"))
        model_queries = queries.toxicity_scores, queries.language_predictions
        return [to_multiset(query(spark, corpus_dir)) for query in model_queries]

    assert run_queries(0) == run_queries(1)


def test_token_digests(spark, corpus_of, tokenizer_dir):
    corpus_dir = corpus_of(documents=make_documents(spark, ["Hello world", None]))
    assert sorted(queries.bpe_round_trip(spark, corpus_dir).collect()) == [
        (0, 2, sha256("15496,995"), sha256("Hello world")),
        (1, 0, sha256(""), sha256("")),
    ]


def test_duplicates_are_packed_into_separate_sequences(spark, corpus_of, tokenizer_dir):
    corpus_dir = corpus_of(
        documents=make_documents(spark, ["Hello world"] * 3 + ["Other words", None])
    )
    chunks = collect_by_key(queries.packing_layout(spark, corpus_dir))
    sequence_ids = [chunks[doc_id]["sequence_id"] for doc_id in range(5)]
    assert (
        len(set(sequence_ids[:3])) == 3
        and sequence_ids[3] in sequence_ids[:3]
        and sequence_ids[4] is None
    )


def test_pii_spans_are_counted_and_ordered_by_start_and_kind(spark, corpus_of):
    text = "😀 +000000000000@a.example or call 202-555-0143"
    findings_df = queries.pii_findings(
        spark, corpus_of(documents=make_documents(spark, [text, None]))
    )
    rule_based_spans = "email:2:25,phone:2:15,card:3:15"
    assert sorted(findings_df.collect()) == [
        (0, 1, 0, 1, 1, sha256(rule_based_spans), f"{rule_based_spans},phone:34:46"),
        (1, 0, 0, 0, 0, sha256(""), ""),
    ]


def test_every_page_gets_a_verdict(spark, corpus_of):
    rows = [(1, "http://WWW.example.com/en/a?b"), (1, "http://a.net/fr/"), (None, None)]
    corpus_dir = corpus_of(
        pages=create_small_df(spark, rows, "page_id bigint, url string")
    )
    assert set(
        to_multiset(queries.url_verdicts(spark, corpus_dir).drop("url_score"))
    ) == {
        (1, "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        (1, "a.net", "/fr/", "net/fr/", "block"),
        (None, "", "", None, "allow"),
    }
