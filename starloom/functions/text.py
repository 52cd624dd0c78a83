"""Normalization of user-entered text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, translate, trim

LATIN_BLOCKS = (range(0xC0, 0x250), range(0x1E00, 0x1F00))

# Maps each accented Latin letter to its ASCII base letter using Unicode NFD decomposition.
UNACCENTED_LETTERS = {
    letter: plain
    for block in LATIN_BLOCKS
    for letter in map(chr, block)
    if (plain := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def tidy_text(typed: Column) -> Column:
    """Lowercase the text, strip accents, collapse whitespace to single spaces and trim."""
    translated = translate(
        lower(typed), "".join(UNACCENTED_LETTERS), "".join(UNACCENTED_LETTERS.values())
    )
    unaccented = regexp_replace(translated, r"\p{InCombiningDiacriticalMarks}+", "")
    return trim(regexp_replace(unaccented, r"[\s\p{Z}]+", " "))


def is_other_script(text: Column) -> Column:
    """Check whether the text contains letters and none of them are Latin."""
    return text.rlike(r"\p{L}") & ~text.rlike(r"\p{IsLatin}")
