"""Tokenisers and text clean-up as column expressions (Java regular expressions, JVM-side).

Patterns are written with explicit Unicode classes because Java's ``\\s`` and ``\\W`` are
ASCII-only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace: U+0009..U+000D, U+001C..U+001F, U+0085 and every Unicode separator (category Z,
# which includes U+00A0 no-break space and U+3000 ideographic space).
WHITESPACE_RUN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"
# Anything that is not a letter (L), a digit (N) or an underscore separates words.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
# Characters outside 7-bit ASCII.
NON_ASCII = r"[^\x00-\x7F]"


def _non_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def whitespace_tokens(text: Column) -> Column:
    """Array of the maximal non-whitespace runs of ``text``, exactly as written."""
    return _non_empty(F.split(text, WHITESPACE_RUN))


def word_tokens(text: Column) -> Column:
    """Array of lower-cased words of ``text``: runs of letters, digits and underscores.

    ``lower`` applies full, locale-independent Unicode case mapping, including the
    final-sigma rule.
    """
    return _non_empty(F.split(F.lower(text), NON_WORD_RUN))


def strip_non_ascii(text: Column) -> Column:
    """``text`` with every character outside U+0000..U+007F deleted."""
    return F.regexp_replace(text, NON_ASCII, "")
