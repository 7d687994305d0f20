"""Unicode-aware text cleaning.

Spark's ``trim`` and ``initcap`` treat only ASCII spaces as padding and word boundaries. The feed is padded with tabs
and non-breaking spaces and has names such as ``ana-maria d'ávila``, so neither is sufficient.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace."""
    text = as_column(text)
    # Trimming by a set of characters scans the whole string, so skip it when both ends are visible ASCII.
    encoded = text.cast("binary")
    boundary_bytes = F.substring(encoded, 1, 1), F.substring(encoded, -1, 1)
    is_trimmed = (F.least(*boundary_bytes) >= b"!") & (
        F.greatest(*boundary_bytes) <= b"~"
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def fold(text: Column | str) -> Column:
    """Trim and lowercase text to normalize emails, names and statuses for comparison."""
    return F.lower(strip(text))


def has_text(text: Column | str) -> Column:
    """Check whether the text contains a non-whitespace character. Never returns null."""
    return F.coalesce(as_column(text).rlike(r"\P{IsWhite_Space}"), F.lit(False))


def stripped_matches(text: Column | str, pattern: str) -> Column:
    """Check whether the trimmed text fully matches ``pattern``. Returns null for null input."""
    return as_column(text).rlike(
        rf"\A\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+\z"
    )


def is_padded(text: Column | str) -> Column:
    """Check whether the text has leading or trailing whitespace. Never returns null."""
    return ~strip(text).eqNullSafe(as_column(text))


def title_case(text: Column | str) -> Column:
    """Trim the text and convert it to title case, treating each sequence of letters as a word."""

    def capitalize(token: Column) -> Column:
        word = F.concat(
            F.upper(F.substring(token, 1, 1)), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\A\p{L}"), word).otherwise(token)

    tokens = F.regexp_extract_all(strip(text), F.lit(r"\p{L}+|\P{L}+"), 0)
    # Most names are already in title case, and one regex match is much cheaper than rebuilding them.
    is_title_case = as_column(text).rlike(r"\A(?:\p{Lu}\p{Ll}*+(?!\p{L})|\P{L}++)*+\z")
    return F.when(is_title_case, strip(text)).otherwise(
        F.array_join(F.transform(tokens, capitalize), "")
    )


def state_code(state: Column | str) -> Column:
    """Return the first two characters of the trimmed state, preserving case."""
    return F.substring(strip(state), 1, 2)
