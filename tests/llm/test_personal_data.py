"""PII detection tests. All addresses and numbers are synthetic or published sample values."""

import hashlib
import re
from random import Random

import pytest

from tests.llm.corpora import (
    write_corpus_dataset,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    collect_as_map,
    read_table_rows,
)
from wardlake.llm.personal_data import find_personal_data, passes_luhn, passes_mod97
from wardlake.llm.queries import personal_data_report


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_digits = [
        d if i % 2 == 0 else 2 * d - 9 * (d > 4)
        for i, d in enumerate(extract_digits(text)[::-1])
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def build_expected_report(row):
    spans = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, row["text"] or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = {
        f"n_{kind}": sum(span[2] == kind for span in spans) for kind in REFERENCE_RULES
    }
    digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
    return {"doc_id": row["doc_id"], **counts, "base_sha256": digest}


def test_core_pii_types_match_reference_regexes(spark, shared_dir, tmp_path):
    rng = Random(1)
    fragments = [
        *"a_@@..+-( )é😀\n",
        "b.c",
        "1",
        "0",
        "25.",
        "256",
        "4111 1111",
        "11111111",
        "1.2.3.4",
    ]
    fuzzed_texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    rows = [
        *read_table_rows(shared_dir, "documents"),
        *make_document_rows(fuzzed_texts, 10**6),
        *make_edge_case_rows(),
    ]
    report = personal_data_report(spark, write_corpus_dataset(tmp_path, documents=rows))
    assert_same_rows(
        collect_dicts(report.drop("spans")),
        [build_expected_report(row) for row in rows],
    )


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
        "pay DE89370400440532013001 now": "pay DE89370400440532013001 now",
        "né 😀 NPI 1234567893.": "né 😀 NPI [NPI].",
        "NPI 1234567894": "NPI 1234567894",
        "about 1234567893 grains": "about 1234567893 grains",
        "NHS 943 476 5919": "NHS [NHS]",
        "she has 123-45-6789": "she has [SSN]",
        "order 123-45-6789": "order 123-45-6789",
        "ssn 666-45-6789": "ssn 666-45-6789",
        "born 1980-02-03": "born [BIRTHDATE]",
        "built 1980-02-03": "built 1980-02-03",
        "call (202) 555-0142": "call [TEL]",
        "call +1 (202) 555-0142": "call [PHONE]",
        "at 2001:db8::8a2e:370 12:30:45": "at [IPV6] 12:30:45",
        "sample 4111111111111111@mail.example.com!": "sample [EMAIL]!",
    }
    redacted_df = find_personal_data(
        create_documents_df(spark, make_document_rows(list(cases))), redact=True
    )
    assert collect_as_map(redacted_df, "doc_id", "redacted") == dict(
        enumerate(cases.values())
    )


def test_context_adjusts_core_span_score_without_removing_span(spark):
    texts = [f"{word} 4111 1111 1111 1111" for word in ("dummy", "the", "Visa")]
    spans = collect_as_map(
        find_personal_data(create_documents_df(spark, make_document_rows(texts))),
        "doc_id",
        "spans",
    )
    assert [spans[doc_id][0]["score"] for doc_id in range(3)] == pytest.approx(
        [0.4, 0.65, 1.0]
    )


def test_long_near_matches_are_scanned_in_linear_time(spark):
    text = f"{'a' * 400_000} {'7' * 400_000} {'9' * 5000}.1.1.1 x@y.example 192.0.2.1"
    [row] = collect_dicts(
        find_personal_data(create_documents_df(spark, make_document_rows([text])))
    )
    assert [span["kind"] for span in row["spans"]] == ["email", "ip"]


def test_checksums_detect_all_single_digit_errors():
    for validator, valid in (
        (passes_luhn, "79927398713"),
        (passes_mod97, "DE89370400440532013000"),
    ):
        for pos in range(2, len(valid)):
            variants = (
                valid[:pos] + digit + valid[pos + 1 :] for digit in "0123456789"
            )
            assert list(filter(validator, variants)) == [valid]
