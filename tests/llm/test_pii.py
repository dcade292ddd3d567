"""Test rule-based PII spans against reference regexes, and the model on unseen sentences.

All addresses, numbers and keys in this module are synthetic.
"""

import random
import re

import pytest

from shelfgate.llm.pii import find_pii, fit_pii, redact_pii
from shelfgate.llm.pii_examples import inject_synthetic_pii
from shelfgate.llm.queries import train_corpus_pii_model
from shelfgate.session import create_small_df
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, prose, collect_by_key

ANNOTATED_DDL = "text string, spans array<struct<kind: string, start: int, end: int>>"


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    terms = (
        d * (1 + position % 2)
        for position, d in enumerate(reversed(extract_digits(value)))
    )
    return sum(term // 10 + term % 10 for term in terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 12 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_corpus_pii_model(
        make_documents(spark, [*EDGE_CASE_TEXTS, *map(prose, range(50))])
    )


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [*"a_@@..-+ 09(😀\n", "255", "256", "1.2.", "b.c", "0" * 12]
    fragments += ["4111 1111 1111 1111", "+1 555"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+000000000000@a.b",
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3_000)
    ]
    results = collect_by_key(find_pii(make_documents(spark, texts), model))
    for doc_id, text in enumerate(texts):
        spans = (span for span in results[doc_id]["pii_spans"] if span["certain"])
        assert [
            (s["kind"], s["start"], s["end"]) for s in spans
        ] == find_reference_spans(text)


def test_classifies_candidates_by_format_and_context(spark, model):
    hex_token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    redactions = {
        "Please call 2025550143 after six.": "Please call [PHONE] after six.",
        "Our office is on (202) 555-0143.": "Our office is on [PHONE].",
        "Their SSN is 900123456, they said.": "Their SSN is [NATIONAL_ID], they said.",
        "Paid by card 4111 1111 1111 1112 today": "Paid by card [CARD] today",
        "Sam was born on 03/04/1985 in town": "Sam was born on [BIRTH_DATE] in town",
        "Ask sam.doe [at] example [dot] org about it": "Ask [EMAIL] about it",
        "Seen from 2001:db8::8a2e:370:7334 at noon": "Seen from [IP] at noon",
        "Send it to DE00 1234 5678 9012 3456 78 soon": "Send it to [BANK_ACCOUNT] soon",
        f"export AUTH_TOKEN={hex_token}": "export AUTH_TOKEN=[SECRET]",
    }
    clean_texts = [
        "Your order 2025550143 has shipped.",
        "The tracking number is 4111111111111112.",
        "It was published 03/04/1985 at 12:30:45.",
        f"Fixed in commit {hex_token}",
        "From 1914-1918 some 1 250 000 people left, or 3.14159265 in a hundred.",
        "Look at this. We met at noon, and version 10.2.3000.456 was out.",
        prose(99, 2_000),
    ]
    expected = redactions | dict(zip(clean_texts, clean_texts))
    results = collect_by_key(redact_pii(make_documents(spark, list(expected)), model))
    assert [results[doc_id]["text"] for doc_id in range(len(expected))] == list(
        expected.values()
    )


def test_redacts_emails_with_obfuscated_at_sign(spark, model):
    # The email address is synthetic.
    at_variants = [" at ", " AT ", " At ", " @ ", "[At]", " [aT] ", "(At)", "[at)"]
    texts = [f"Contact jsmith{at}example.com" for at in at_variants]
    results = collect_by_key(redact_pii(make_documents(spark, texts), model))
    assert [results[doc_id]["text"] for doc_id in range(len(texts))] == [
        "Contact [EMAIL]"
    ] * len(texts)


def test_redaction_handles_overlapping_spans_and_edge_case_rows(spark, model):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    expected = {text: text for text in EDGE_CASE_TEXTS} | {
        f"{bom}😀 a@b.example{bom} é 192.0.2.1": f"{bom}😀 [EMAIL]{bom} é [IP]",
        "root@192.0.2.1 and +1 202 555 0143!": "[EMAIL] and [PHONE]!",
        "a@b.c_d@e.f": "[EMAIL][EMAIL]",
    }
    docs = corpora.with_clashing_columns(
        make_documents(spark, list(expected)), "pii_spans", "f"
    )
    redacted_df = redact_pii(docs, model)
    results = collect_by_key(redacted_df)
    assert [results[doc_id]["text"] for doc_id in range(len(expected))] == list(
        expected.values()
    )
    assert corpora.keeps_clashing_columns(results[0]) and corpora.has_no_python_nodes(
        redacted_df
    )
    assert redact_pii(make_documents(spark, []), model).collect() == []


def test_long_runs_and_many_spans_take_linear_time(spark, model):
    long_runs = [
        "a" * 500_000 + " @ 1",
        "1 " * 250_000,
        "7" * 500_000,
        "x@" + "a." * 250_000 + "a",
    ]
    texts = [*long_runs, "é a@b.example " * 40_000]
    results = collect_by_key(redact_pii(make_documents(spark, texts), model))
    span_counts = [
        sum(span["certain"] for span in results[doc_id]["pii_spans"])
        for doc_id in range(5)
    ]
    assert span_counts == [0, 0, 0, 1, 40_000]
    assert results[4]["text"] == "é [EMAIL] " * 40_000


def test_model_learns_from_custom_annotations(spark):
    rows = [(f"row {n}: 900-12-{n:04}", []) for n in range(100)]
    rows += [
        (f"55501{n:05} rang", [{"kind": "phone", "start": 0, "end": 10}])
        for n in range(100)
    ]
    custom_model = fit_pii(
        spark.createDataFrame([*rows, (None, None)], ANNOTATED_DDL), trees=2
    )
    redacted_df = redact_pii(
        make_documents(spark, ["2025550143 and 900-12-3456"]), custom_model
    )
    assert redacted_df.first().text == "[PHONE] and 900-12-3456"


def test_injects_value_into_every_document_and_preserves_original_words(spark):
    texts = [*EDGE_CASE_TEXTS, *(f"#{n} {prose(n, 30)} part_{n}/7" for n in range(600))]
    injected_rows = inject_synthetic_pii(
        make_documents(spark, texts).orderBy("doc_id")
    ).collect()
    assert len(injected_rows) == len(texts)
    for text, (augmented_text, spans, (start, end)) in zip(texts, injected_rows):
        context_words = iter((augmented_text[:start] + augmented_text[end:]).split(" "))
        assert start < end and all(
            word in context_words for word in (text or "").split(" ")
        )
        assert [(span.start, span.end) for span in spans] in ([], [(start, end)])


def test_calibrates_thresholds_on_labelled_ranges_of_deduplicated_texts(spark):
    def make_phone_example(n, kind=None, known=(0, 10)):
        return f"55501{n:05} rang", [(kind, 0, 10)] if kind else [], known

    def fit_and_redact(calibration_rows):
        ddl = f"{ANNOTATED_DDL}, known struct<start: int, end: int>"
        train_rows = [(f"row {n}: 900-12-{n:04}", [], None) for n in range(100)]
        train_rows += [make_phone_example(n, "phone") for n in range(100)]
        train_df, calibration_df = (
            spark.createDataFrame(rows, ddl) for rows in (train_rows, calibration_rows)
        )
        custom_model = fit_pii(train_df, trees=2, calibration=calibration_df)
        return (
            redact_pii(make_documents(spark, ["2025550143"]), custom_model).first().text
        )

    assert fit_and_redact([make_phone_example(n) for n in range(500)]) == "2025550143"
    assert (
        fit_and_redact(
            [make_phone_example(n, known=(11, 15)) for n in range(500)]
            + [make_phone_example(0)] * 500
        )
        == "[PHONE]"
    )


def test_model_trained_on_empty_input_redacts_only_rule_based_spans(spark):
    empty_model = fit_pii(create_small_df(spark, [], ANNOTATED_DDL))
    redacted_df = redact_pii(make_documents(spark, ["a@b.c 202-555-0143"]), empty_model)
    assert redacted_df.first().text == "[EMAIL] 202-555-0143"
