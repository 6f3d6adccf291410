"""Text comparison that ignores case and accents but not spaces.

Names in the order records come in several spellings of one value: upper case,
with or without accents (``Café`` and ``CAFE``). Reports and de-duplication treat
those as equal, while a trailing space still makes a different value.

Spark's ``UNICODE_CI_AI`` collation states the same rule for Latin, Greek and Cyrillic letters.
``text_key`` derives a plain key with built-in functions instead, which every kind of
table and join can hold. Vowel signs of other scripts are letters, not accents, and
stay. Group or join on the key and show one original spelling per group with
``min`` (binary order).
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that Unicode does not decompose, or not to plain letters, and what they equal.
_SPECIAL = {"ø": "o", "ł": "l", "ŀ": "l", "đ": "d", "ð": "d", "ħ": "h", "ß": "ss", "æ": "ae", "œ": "oe", "ς": "σ", "ͺ": "ι", "ґ": "г"}

# Letters with a mark that makes them letters of their own, and their form in two characters.
_OWN_LETTERS = {"й": "и\u0306"}

# Latin beyond ASCII, Greek and Cyrillic.
_BLOCKS = [(0x00C0, 0x0250), (0x0370, 0x0530), (0x1E00, 0x2000)]


def _folds() -> dict[str, str]:
    """Lower-case letters beyond ASCII and what remains of each without its accents."""
    folds = dict(_SPECIAL)
    for letter in (chr(code) for block in _BLOCKS for code in range(*block)):
        parts = unicodedata.normalize("NFKD", letter).lower()
        base = "".join(_SPECIAL.get(c, c) for c in parts if not unicodedata.combining(c))
        if letter == letter.lower() and letter.isalpha() and base != letter and letter not in {*folds, *_OWN_LETTERS}:
            folds[letter] = base
    return folds


_FOLDS = _folds()
_SINGLE = {letter: base for letter, base in _FOLDS.items() if len(base) == 1}
_DOUBLE = {letter: base for letter, base in _FOLDS.items() if len(base) > 1}

# Combining accents left by decomposed letters (e followed by U+0301).
_COMBINING_ACCENTS = r"[\u0300-\u036F]+"


def text_key(col: Column | str) -> Column:
    """Binary key under which spellings differing only in case or accents are equal.

    NULL stays NULL, so NULL forms its own group in ``groupBy``.
    """
    c = F.col(col) if isinstance(col, str) else col
    lowered = composed = F.lower(c)
    for letter, parts in _OWN_LETTERS.items():
        composed = F.replace(composed, F.lit(parts), F.lit(letter))
    folded = F.regexp_replace(F.translate(composed, "".join(_SINGLE), "".join(_SINGLE.values())), _COMBINING_ACCENTS, "")
    for letter, base in _DOUBLE.items():
        folded = F.replace(folded, F.lit(letter), F.lit(base))
    # Pure ASCII text (as many bytes as characters) has no accents to fold.
    return F.when(F.octet_length(c) == F.length(c), lowered).otherwise(folded)


def key_name(column: str) -> str:
    """Name of the helper column holding ``text_key`` of ``column``."""
    return f"_key_{column}"


def with_text_keys(df, columns):
    """Add one ``_key_<column>`` column per text column."""
    return df.select("*", *[text_key(c).alias(key_name(c)) for c in columns])
