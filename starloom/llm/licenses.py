"""Detect licenses and rights notices in text.

A keyword prefilter (one set lookup per word) selects the candidate rules, and only those are
evaluated. Overlapping matches are resolved by priority and containment. Each text is scanned
independently, so no shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from starloom.llm.batches import map_values
from starloom.llm.columns import sanitize_utf8
from starloom.llm.license_rules import MARKER_PRIORITY, RULES, Rule

# Translation table that lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "label": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "confidence": pa.float64(),
        }
    )
)
SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "markers": MATCHES_TYPE, "detections": MATCHES_TYPE}
)


class LicenseMatch(NamedTuple):
    """A labeled match spanning the zero-based word offsets [start, end)."""

    label: str
    start: int
    end: int
    confidence: float


class ScanResult(NamedTuple):
    """All marker phrase matches and unsuppressed detections, each sorted by start offset."""

    n_words: int
    markers: list[LicenseMatch]
    detections: list[LicenseMatch]


class LicenseScanner:
    def __init__(self, rules: Sequence[Rule] = RULES):
        self.rules = rules
        self.by_keyword = defaultdict(list)
        for index, rule in enumerate(rules):
            self.by_keyword[rule.keyword.encode()].append(index)
        self.keywords = frozenset(self.by_keyword)

    def scan(self, text: str) -> ScanResult:
        words = text.encode().translate(WORD_BYTES).split()
        keyword_hits = self.keywords.intersection(words)
        if not keyword_hits:
            return ScanResult(len(words), [], [])
        normalized = f" {b' '.join(words).decode()} "
        rule_indices = sorted(
            index for keyword in keyword_hits for index in self.by_keyword[keyword]
        )
        rules = [self.rules[index] for index in rule_indices]
        matches = [
            (rule.priority, match)
            for rule in rules
            for match in _find_matches(rule, normalized)
        ]
        markers = [match for priority, match in matches if priority == MARKER_PRIORITY]
        return ScanResult(
            len(words),
            _sort_by_start(markers),
            _sort_by_start(_suppress_overlaps(matches, len(words))),
        )


def scan_licenses(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Scan each text in full and return its `ScanResult` as a struct column.

    Words are delimited by non-alphanumeric ASCII characters. Null or empty text yields zero words
    and no matches. The result does not depend on any other column or row, so duplicate rows get
    identical results.
    """
    return map_values(LicenseScanner(rules).scan, sanitize_utf8(text), SCAN_RESULT_TYPE)


def _find_matches(rule: Rule, normalized: str) -> Iterator[LicenseMatch]:
    """Yield a rule's matches in `normalized`, which must have a space on both sides of each word."""
    word_offset, char_offset = 0, 0
    for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized):
        word_offset += normalized.count(" ", char_offset, match.start())
        char_offset = match.start()
        yield LicenseMatch(
            rule.label, word_offset, word_offset + match[0].count(" "), rule.confidence
        )


def _suppress_overlaps(
    matches: list[tuple[int, LicenseMatch]], n_words: int
) -> list[LicenseMatch]:
    """Drop matches overlapping a retained higher-priority match or nested in an equal-priority one.

    If two matches have the same span and priority, the one from the earlier rule is retained.
    """
    detections: list[LicenseMatch] = []
    covered = bytearray(n_words)
    for level in sorted({priority for priority, _ in matches}, reverse=True):
        level_matches = [match for priority, match in matches if priority == level]
        candidates = [
            match
            for match in level_matches
            if not any(covered[match.start : match.end])
        ]
        max_end = 0
        for match in sorted(candidates, key=lambda match: (match.start, -match.end)):
            if match.end > max_end:
                max_end = match.end
                detections.append(match)
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
    return detections


def _sort_by_start(matches: list[LicenseMatch]) -> list[LicenseMatch]:
    return sorted(matches, key=lambda match: match.start)
