"""Tokenizers and text predicates as native Column expressions.

Four tokenizers are kept apart because they give different words:

- ``ascii_words``: lower-case, split on anything but ASCII letters, digits and
  ``_`` (so ``café`` gives ``caf``), empties dropped.
- ``whitespace_words``: lower-case, split on runs of Unicode white space,
  empties dropped; punctuation stays in the word.
- ``jvm_whitespace_tokens``: split on runs of ASCII white space keeping case,
  with the leading-empty-token rule of a JVM ``split``.
- ``space_pieces``: split at every single space, each piece trimmed of code
  points 0-32, optionally lower-cased, empties dropped; inner tabs stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
# The JVM's \s: space, tab, newline, vertical tab, form feed, carriage return.
ASCII_SPACE_CLASS = r"[ \t\n\x{0B}\f\r]"
# Code points 0 to 32, trimmed from both ends of a space-split piece.
CONTROL_OR_SPACE = r"[\x{00}-\x{20}]"


def _non_empty(arr: Column) -> Column:
    return F.filter(arr, lambda x: x != F.lit(""))


def ascii_words(line: Column) -> Column:
    """Array of lower-cased ASCII word tokens (letters, digits, underscore)."""
    return _non_empty(F.split(F.lower(line), r"[^a-z0-9_]+", -1))


def whitespace_words(line: Column) -> Column:
    """Array of lower-cased tokens split on runs of Unicode white space."""
    return _non_empty(F.split(F.lower(F.translate(line, "Σİ", "σi")), UNICODE_SPACE_CLASS + "+", -1))


def jvm_whitespace_tokens(line: Column) -> Column:
    """Split on ASCII white-space runs like a JVM ``String.split("\\s+")``.

    Case is kept.  A leading empty token stays when the line starts with white
    space, trailing empties are dropped, an empty line yields one empty token
    and a line of only white space yields none.
    """
    rtrimmed = F.regexp_replace(line, ASCII_SPACE_CLASS + "+$", "")
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(rtrimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(rtrimmed, ASCII_SPACE_CLASS + "+", -1))
    )


def space_pieces(line: Column, lower: bool = True) -> Column:
    """Pieces between single spaces, trimmed of code points 0-32, empties dropped."""
    pieces = F.split(line, " ", -1)
    trim = f"^{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+$"
    cleaned = F.transform(pieces, lambda p: F.regexp_replace(p, trim, ""))
    if lower:
        cleaned = F.transform(cleaned, lambda p: F.lower(p))
    return _non_empty(cleaned)


def plain_space_pieces(line: Column) -> Column:
    """Pieces between single spaces with case and all characters kept, empties dropped."""
    return _non_empty(F.split(line, " ", -1))


def contains_all(text: Column, keywords: list[str]) -> Column:
    """True when ``text`` holds every keyword as a case-sensitive substring.

    A null text never matches.
    """
    cond = text.isNotNull()
    for kw in keywords:
        cond = cond & text.contains(kw)
    return cond


# Hashtag grammar: '#', then letters, digits or '_', taken as long as possible,
# not preceded by a letter, digit, '_' or '#'.
WORD_CHAR = r"\p{L}\p{N}_"
HASHTAG_PATTERN = rf"(?<![{WORD_CHAR}#])#([{WORD_CHAR}]+)"


def _quote(term: str) -> str:
    return r"\Q" + term.replace(r"\E", r"\E\\E\Q") + r"\E"


def tracked_term_pattern(terms: list[str]) -> str:
    """Regex matching any term as a whole token (term texts taken literally)."""
    alts = "|".join(_quote(t.lower()) for t in terms)
    return rf"(?<![{WORD_CHAR}#])(?:{alts})(?![{WORD_CHAR}])"


def has_tracked_term(text: Column, terms: list[str]) -> Column:
    """True when the lower-cased text carries one of ``terms`` as a whole token."""
    return F.coalesce(F.lower(text).rlike(tracked_term_pattern(terms)), F.lit(False))


def hashtags(text: Column) -> Column:
    """Array of the hashtags in ``text``, without '#', lower-cased, in order."""
    found = F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1)
    return F.transform(found, lambda t: F.lower(t))
