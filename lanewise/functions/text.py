"""Normalize user-entered text: whitespace stripping, lookup keys and accent folding."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise import rules

# Every character with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Hangul syllables decompose algorithmically, without a table (Unicode standard, section 3.12).
_FIRST_SYLLABLE, _LAST_SYLLABLE = 0xAC00, 0xD7A3
_HANGUL_LEADING_CONSONANTS = "".join(map(chr, range(0x1100, 0x1113)))
_HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_HANGUL_TRAILING_CONSONANTS = "".join(map(chr, range(0x11A8, 0x11C3)))


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` would leave tabs and no-break spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    stripped = strip(text)
    return F.when(stripped != "", stripped)


def lookup_key(text: Column | str) -> Column:
    """Normalize a city or country name to the geocode store's key format."""
    return F.lower(strip(text))


def city_key(city: Column | str) -> Column:
    """Return the city's lookup key, or null for a blank name since it identifies no location."""
    return F.lower(strip_to_null(city))


def null_to_unknown(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(rules.UNKNOWN))


def fold(text: Column | str) -> Column:
    """Lowercase the text, apply canonical decomposition (NFD) and remove combining marks."""
    composed_chars, base_chars = _build_diacritic_mapping()
    unaccented = F.regexp_replace(
        F.translate(F.lower(text), composed_chars, base_chars), r"\p{M}", ""
    )
    has_hangul = F.rlike(text, F.lit(r"\p{InHangulSyllables}"))
    decomposed = F.array_join(
        F.transform(F.split(unaccented, ""), _decompose_hangul_syllable), ""
    )
    return F.when(has_hangul, decomposed).otherwise(unaccented)


@cache
def _build_diacritic_mapping() -> tuple[str, str]:
    """Return precomposed characters and their base characters as aligned strings for `translate`."""
    base_by_char = {}
    for char in filter(unicodedata.decomposition, map(chr, range(0xC0, 0x30000))):
        decomposed = unicodedata.normalize("NFD", char)
        base = "".join(
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        )
        if len(base) == 1 and base != char and char == char.lower():
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def _decompose_hangul_syllable(letter: Column) -> Column:
    index = F.ascii(letter) - _FIRST_SYLLABLE
    trailing_count = len(_HANGUL_TRAILING_CONSONANTS) + 1
    lv_index = F.floor(index / trailing_count)
    length = F.lit(1)
    jamo = F.concat_ws(
        "",
        F.substr(
            F.lit(_HANGUL_LEADING_CONSONANTS),
            F.floor(lv_index / len(_HANGUL_VOWELS)) + 1,
            length,
        ),
        F.substr(F.lit(_HANGUL_VOWELS), lv_index % len(_HANGUL_VOWELS) + 1, length),
        F.when(
            index % trailing_count > 0,
            F.substr(
                F.lit(_HANGUL_TRAILING_CONSONANTS), index % trailing_count, length
            ),
        ),
    )
    return F.when(index.between(0, _LAST_SYLLABLE - _FIRST_SYLLABLE), jamo).otherwise(
        letter
    )
