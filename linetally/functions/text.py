"""Tokens and normalized words of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than these five delimiters:
# space, TAB, LF, CR and form feed.  Vertical tab, no-break space and U+2028
# are part of tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Characters removed once from the end of a lower-cased token.
TRAILING_PUNCTUATION = (",", ".", "!")


def token_array(text: Column) -> Column:
    """Array of the tokens of ``text`` in order; empty for blank text."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def normalize_word(token: Column) -> Column:
    """Lower-case a token by the full Unicode mapping and drop one trailing
    ``,`` ``.`` or ``!``.

    Only the last character is tested, so ``wait...`` becomes ``wait..``, a
    lone ``.`` becomes the empty word, and ``?`` stays.
    """
    lowered = F.lower(token)
    last = F.substring(lowered, -1, 1)
    return F.when(
        last.isin(*TRAILING_PUNCTUATION),
        F.substring(lowered, F.lit(1), F.char_length(lowered) - 1),
    ).otherwise(lowered)
