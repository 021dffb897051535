"""Trimming, casing and accent handling."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

_UNCASED_NON_SPACE = r"[^ \p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_WORD_BREAK = "| "

# Fast path: matches typical names and street lines, which `initcap` handles correctly on its own.
_PLAIN_WORDS_PATTERN = r"\A(?:[0-9]++ )?[a-zA-Z à-öø-ÿÀ-ÖØ-ß]*+\z"

_DECOMPOSABLE_CODE_POINT_LIMIT = 0x30000

# The code point of a Hangul syllable encodes its leading consonant, vowel and optional trailing consonant.
_HANGUL_FIRST = chr(0xAC00)
_HANGUL_LAST = chr(0xD7A3)
_HANGUL_LEADS = "".join(map(chr, range(0x1100, 0x1113)))
_HANGUL_VOWELS = "".join(map(chr, range(0x1161, 0x1176)))
_HANGUL_TAILS = " " + "".join(map(chr, range(0x11A8, 0x11C3)))


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Unlike `nullif`, this form benefits from subexpression elimination."""
    column = as_column(text)
    return F.when(column != "", column)


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def title_case(text: Column | str) -> Column:
    """Trim whitespace and capitalize each run of cased letters: " anne-lou 4b" becomes "Anne-Lou 4B".

    `initcap` only starts a word after a space, so a temporary delimiter is inserted after all other uncased
    characters and removed afterwards. A literal pipe gets its own delimiter and is therefore preserved.
    """
    delimited = F.regexp_replace(
        F.btrim(text, F.lit(WHITE_SPACE)), _UNCASED_NON_SPACE, "$0" + _WORD_BREAK
    )
    fallback = F.replace(F.initcap(delimited), F.lit(_WORD_BREAK))
    return F.when(
        F.rlike(text, F.lit(_PLAIN_WORDS_PATTERN)), F.initcap(F.trim(text))
    ).otherwise(fallback)


def title_case_or_null(text: Column | str) -> Column:
    """Apply `title_case`, returning null for blank text."""
    return F.when(F.rlike(text, F.lit(r"\P{IsWhite_Space}")), title_case(text))


def split_on_whitespace(text: Column | str) -> Column:
    """Split the text on whitespace into an array of non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)


def fold_accents(text: Column | str) -> Column:
    """Strip accents from Latin letters, in both composed and decomposed form."""
    folded = F.regexp_replace(
        F.translate(text, *_build_latin_translation()), r"\p{Mn}+", ""
    )
    return F.when(_is_ascii(text), as_column(text)).otherwise(folded)


def match_key(text: Column | str) -> Column:
    """Build a match key from the letters of the uppercased, canonically decomposed text, or null if it has none.

    Strings that differ only in case, accents, spacing or punctuation share a key: "d'Évrac" becomes
    DEVRAC. Letters with no decomposition, such as Œ and Ø, and other scripts are preserved.
    """
    upper = F.upper(text)
    base_letters = F.translate(upper, *_build_upper_case_translation())
    decomposed = (
        F.when(_is_ascii(text), upper)
        .when(
            upper.rlike(f"[{_HANGUL_FIRST}-{_HANGUL_LAST}]"),
            _decompose_hangul(base_letters),
        )
        .otherwise(base_letters)
    )
    return empty_to_null(F.regexp_replace(decomposed, r"\P{L}+", ""))


def _is_ascii(text: Column | str) -> Column:
    return F.octet_length(text) == F.length(text)


def _decompose_hangul(text: Column) -> Column:
    """Decompose Hangul syllables into jamo. No other characters decompose into multiple letters."""

    def decompose_syllable(char: Column) -> Column:
        index = F.ascii(char) - ord(_HANGUL_FIRST)
        jamo = []
        for alphabet in (_HANGUL_TAILS, _HANGUL_VOWELS, _HANGUL_LEADS):
            jamo.insert(0, F.substring(F.lit(alphabet), index % len(alphabet) + 1, 1))
            index = (index / len(alphabet)).cast("int")
        return F.when(
            char.between(_HANGUL_FIRST, _HANGUL_LAST), F.concat(*jamo)
        ).otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), decompose_syllable), "")


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map each letter with a canonical decomposition to its base letter, the first character of its NFD form."""
    decomposable = filter(
        unicodedata.decomposition, map(chr, range(_DECOMPOSABLE_CODE_POINT_LIMIT))
    )
    base_letters = {
        char: unicodedata.normalize("NFD", char)[0]
        for char in decomposable
        if char.isalpha()
    }
    return {char: base for char, base in base_letters.items() if base != char}


def _build_latin_translation() -> tuple[str, str]:
    table = {
        char: base for char, base in _build_base_letter_map().items() if base.isascii()
    }
    return "".join(table), "".join(table.values())


def _build_upper_case_translation() -> tuple[str, str]:
    table = {
        char: base
        for char, base in _build_base_letter_map().items()
        if char == char.upper()
    }
    return "".join(table), "".join(table.values())
