"""PII detection and redaction.

A regular expression finds candidate spans, a validator confirms them, and context words raise or
lower their scores. Each text is processed within its partition, so no shuffle is needed. The
patterns never rescan a run of characters, so run time is linear in the text length.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import make_valid_utf8

from starloom.llm import checksums
from starloom.llm.batches import map_values
from starloom.llm.columns import sanitize_utf8

MIN_SCORE = 0.5

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.3
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build invoice isbn order serial sku tracking version".split()
)
CARD_WORDS = "amex card carte credit debit kreditkarte mastercard tarjeta visa"
PHONE_WORDS = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
NETWORK_WORDS = "address client device host ip ipv6 login mac"

# Maps each IBAN length to the country codes that use it.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
IBAN_PATTERN = "|".join(
    rf"\b(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}\b"
    for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
)

WORD_PATTERN = regex.compile(r"\w+")


class Span(NamedTuple):
    """A PII match at code point offsets [start, end). `core` flags a core recogniser's match."""

    kind: str
    start: int
    end: int
    score: float
    core: bool


SPANS_TYPE = pa.list_(
    pa.struct(
        zip(
            Span._fields,
            [pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.bool_()],
        )
    )
)


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII.

    `score` is the base score of a validated match, and `context` lists the words that boost it.
    Texts containing none of the characters in `needs` are skipped. Validated matches of a `core`
    recogniser are always reported, regardless of score or overlap.
    """

    kind: str
    pattern: str
    score: float
    context: str = ""
    confirm: Callable[[str], bool] = bool
    needs: str = "0123456789"
    core: bool = False

    def find(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches, skipping those that fail validation."""
        if any(character in text for character in self.needs):
            for match in regex.finditer(self.pattern, text):
                if self.confirm(match[0]):
                    start, end = match.span()
                    yield Span(
                        self.kind, start, end, self._score(text, start, end), self.core
                    )

    def _score(self, text: str, start: int, end: int) -> float:
        context_text = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(WORD_PATTERN.findall(context_text.lower()))
        is_boosted = not words.isdisjoint(self.context.split())
        is_penalised = not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                max(
                    self.score
                    + CONTEXT_BOOST * is_boosted
                    - CONTEXT_PENALTY * is_penalised,
                    0.0,
                ),
                1.0,
            ),
            2,
        )


CORE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        "contact correo courriel email mail write",
        needs="@",
        core=True,
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.6,
        NETWORK_WORDS,
        checksums.is_ipv4,
        core=True,
    ),
    Recogniser(
        "card", r"[0-9](?:[ -]?[0-9])++", 0.6, CARD_WORDS, checksums.is_card, core=True
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.6,
        PHONE_WORDS,
        checksums.is_phone,
        "+",
        core=True,
    ),
)

RECOGNISERS = (
    *CORE_RECOGNISERS,
    Recogniser(
        "iban", IBAN_PATTERN, 0.85, "account bank iban konto", checksums.is_iban
    ),
    # The core patterns greedily consume a trailing number and then fail validation. These two
    # match the standard digit groupings, so they find card and phone numbers next to other digits.
    Recogniser(
        "grouped_card",
        r"\b[2-6][0-9]{3}"
        r"(?:[0-9]{9,15}|([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|([ -])[0-9]{6}\2[0-9]{5})\b",
        0.6,
        CARD_WORDS,
        checksums.is_card,
    ),
    Recogniser(
        "grouped_phone",
        r"(?:(?:\+1 ?)?\([0-9]{3}\) ?|\+1[ .-][0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        0.6,
        PHONE_WORDS,
    ),
    Recogniser(
        "national_phone",
        r"\b(?:[2-9][0-9]{2}[.-][0-9]{3}[.-][0-9]{4}|0[1-9](?:[ ./-]?[0-9]){7,10})\b",
        0.3,
        PHONE_WORDS,
        checksums.is_phone,
    ),
    Recogniser(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        0.5,
        "security social ssn",
        checksums.is_ssn,
    ),
    Recogniser(
        "sin",
        r"\b[0-9]{3}([ -]?)[0-9]{3}\1[0-9]{3}\b",
        0.2,
        "insurance nas",
        checksums.luhn,
    ),
    Recogniser(
        "nir",
        r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        0.45,
        "insee nir sociale sécurité",
        checksums.is_french_insurance_number,
    ),
    Recogniser(
        "dni", r"\b[0-9]{8}-?[A-Z]\b", 0.55, "dni documento nif", checksums.is_dni
    ),
    Recogniser(
        "nhs",
        r"\b[0-9]{3} ?[0-9]{3} ?[0-9]{4}\b",
        0.2,
        "nhs patient",
        checksums.is_nhs_number,
    ),
    Recogniser(
        "routing", r"\b[0-9]{9}\b", 0.2, "aba routing", checksums.is_routing_number
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        0.6,
        NETWORK_WORDS,
        checksums.is_ipv6,
    ),
    Recogniser(
        "mac",
        r"(?<![\w:])[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5}(?![\w:])",
        0.5,
        NETWORK_WORDS,
    ),
)


def find_spans(
    text: str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the PII spans in a text, sorted by start offset and then by `recognisers` order.

    A non-core span is kept only if it reaches `min_score` and is not contained in another span.
    """
    candidates = [
        span
        for recogniser in recognisers
        for span in recogniser.find(text)
        if span.core or span.score >= min_score
    ]
    nested, max_end = set(), 0
    for span in sorted(
        candidates, key=lambda span: (span.start, -span.end, not span.core)
    ):
        if span.end <= max_end and not span.core:
            nested.add(span)
        max_end = max(max_end, span.end)
    return sorted(
        (span for span in candidates if span not in nested), key=lambda span: span.start
    )


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as [EMAIL]. Overlaps merge into the first span."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def detect_pii(
    text: Column | str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array column of the spans that `find_spans` detects in each full text.

    Null or empty text yields no spans. The result depends on no other column or row, so duplicate
    rows get identical results.
    """
    return map_values(
        lambda value: find_spans(value, recognisers, min_score),
        sanitize_utf8(text),
        SPANS_TYPE,
    )


def redact_pii(
    text: Column | str,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Mask the PII in a text column. Nulls and texts without PII are unchanged."""

    def redact(value: str | None) -> str | None:
        return value and mask_spans(value, find_spans(value, recognisers, min_score))

    return map_values(redact, make_valid_utf8(text), pa.string())
