"""Text expressions: tokenising, cleaning and word features.

Everything here is a native column expression; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space set, written out so that every engine reads the same class:
# tab, line feed, vertical tab, form feed, carriage return, space, next line,
# no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space,
# ideographic space.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
NOT_A_LETTER = "[^\\p{L}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_pieces(c: str | Column) -> Column:
    """Array of the pieces between single U+0020 spaces; empty pieces are kept."""
    return F.split(_col(c), " ", -1)


def whitespace_tokens(c: str | Column) -> Column:
    """Array of the maximal runs of non-white-space characters (no empty tokens)."""
    return F.filter(F.split(_col(c), WHITESPACE_RUN, -1), lambda t: t != "")


def letters_only(c: str | Column) -> Column:
    """Remove every character that is not a Unicode letter; case is kept."""
    return F.regexp_replace(_col(c), NOT_A_LETTER, "")


def cleaned_words(c: str | Column) -> Column:
    """Array of letter-only words: white-space tokens stripped of non-letters, empties dropped."""
    return F.filter(
        F.transform(whitespace_tokens(c), lambda t: F.regexp_replace(t, NOT_A_LETTER, "")),
        lambda w: w != "",
    )


def capitalize_first(c: str | Column) -> Column:
    """Upper-case the first character by Unicode rules and keep the rest unchanged.

    Unlike ``initcap`` this leaves every later word as it is.
    """
    col = _col(c)
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 2147483647))


def initial(c: str | Column, lower: bool = True) -> Column:
    """First character of the word, after lower-casing it when ``lower`` is set."""
    col = F.lower(_col(c)) if lower else _col(c)
    return F.substring(col, 1, 1)


def contains_all(c: str | Column, chars: str, strict: bool = False) -> Column:
    """True when every character of ``chars`` occurs in the text.

    With ``strict`` the text must also hold some character outside ``chars``.
    """
    col = _col(c)
    test = None
    for ch in chars:
        part = col.contains(ch)
        test = part if test is None else test & part
    if strict:
        test = test & (F.length(F.translate(col, chars, "")) > 0)
    return test
