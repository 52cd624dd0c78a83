"""PII detection tests. All addresses and numbers are synthetic or published test values."""

import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.pii import find_spans, detect_pii, redact_pii
from starloom.llm.queries import personal_data_report
from tests.llm.prose import add_conflicting_columns, collect_column, documents


def passes_luhn(digits: str) -> bool:
    doubled = "".join(
        str(int(digit) * (1 + index % 2)) for index, digit in enumerate(digits[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    """Find spans of the core PII types using naive backtracking regexes."""
    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def found(text: str) -> list[tuple[str, str]]:
    return [(span.kind, text[span.start : span.end]) for span in find_spans(text)]


TEXT_FRAGMENTS = [
    *"@@...++-- _a0()é😀",
    "1",
    "25",
    "256",
    "4111",
    "1111",
    "0000",
    "b.c",
    "1.2.3",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_core_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_spans(text) if span.core] == find_reference_spans(
        text
    )


@pytest.mark.parametrize(
    ("kind", "before", "valid", "invalid"),
    [
        ("card", "", "4111 1111 1111 1111", "4111 1111 1111 1112"),
        ("ip", "", "192.0.2.255", "192.0.2.256"),
        ("iban", "", "GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32"),
        ("ssn", "", "123-45-6789", "666-45-6789"),
        ("dni", "", "12345678Z", "12345678A"),
        ("ipv6", "", "2001:db8::8a2e:370", "12:30:45"),
        ("routing", "routing ", "011000015", "011000016"),
        ("nhs", "NHS ", "943 476 5919", "943 476 5918"),
        ("sin", "insurance ", "046 454 286", "046 454 287"),
        ("nir", "sécurité sociale ", "2 69 05 49 588 157 80", "2 69 05 49 588 157 81"),
    ],
)
def test_validators_accept_valid_and_reject_invalid_values(
    kind, before, valid, invalid
):
    assert found(f"{before}{valid}.") == [(kind, valid)]
    assert found(f"{before}{invalid}.") == []


def test_context_adjusts_score_but_never_drops_core_spans():
    scores = [
        find_spans(f"{word} 10.1.2.3")[0].score for word in ("version", "at", "host")
    ]
    assert scores == [0.3, 0.6, 0.95]


def test_low_confidence_spans_are_filtered_by_context():
    assert found("Call 212-555-0123") == [("national_phone", "212-555-0123")]
    assert found("Part 212-555-0123") == []
    assert found("Invoice 123-45-6789") == []


def test_detects_adjacent_numbers():
    assert found("+1 (208) 555-0177 4111111111111111") == [
        ("grouped_phone", "+1 (208) 555-0177"),
        ("grouped_card", "4111111111111111"),
    ]


def test_detects_adjacent_email_addresses():
    assert found("a@b.c_d@e.f") == [("email", "a@b.c"), ("email", "_d@e.f")]


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "+1 ", "a@", "f:"])
def test_detects_pii_after_long_repetitive_prefix(unit):
    assert found(unit * 100_000 + "; ann@example.com")[-1] == (
        "email",
        "ann@example.com",
    )


def test_handles_edge_case_rows(spark):
    texts = [
        None,
        "",
        "nothing here",
        "😀 ann@example.com",
        "😀 ann@example.com",
        "a@10.0.0.1!",
    ]
    df = add_conflicting_columns(documents(spark, texts))
    spans = [
        [span[:3] for span in doc_spans]
        for doc_spans in collect_column(df, detect_pii("text"))
    ]
    assert spans == [
        [],
        [],
        [],
        *[[("email", 2, 17)]] * 2,
        [("email", 0, 10), ("ip", 2, 10)],
    ]
    assert collect_column(df, redact_pii("text")) == [
        *texts[:3],
        *["😀 [EMAIL]"] * 2,
        "[EMAIL]!",
    ]
    assert collect_column(df.limit(0), detect_pii("text")) == []


def test_report_matches_reference_regexes(spark, medium_data):
    report = {
        row.doc_id: row for row in personal_data_report(spark, medium_data).collect()
    }
    input_rows = pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
    assert len(report) == len(input_rows) and any(row.n_card for row in report.values())
    for document in input_rows:
        row, spans = report[document["doc_id"]], find_reference_spans(document["text"])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        kinds = [kind for kind, _, _ in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(","))
