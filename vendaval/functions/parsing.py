"""Parse feed strings into typed values. Invalid values become null; nothing is inferred, rounded or rolled over."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.functions.text import as_column, strip, stripped_matches
from vendaval.schemas import AMOUNT_TYPE, CUSTOMER_FIELDS

# Placeholders that the source systems use for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")


@dataclass(frozen=True)
class DateFormat:
    """A date format, defined by a full-match regex and an optional replacement that yields ``yyyy-MM-dd``."""

    name: str
    pattern: str
    as_iso: str | None = None

    def parse(self, text: Column | str) -> Column:
        """Parse the trimmed text as a date in this format, returning null on failure."""
        iso = (
            F.regexp_replace(strip(text), self.pattern, self.as_iso)
            if self.as_iso
            else strip(text)
        )
        return F.when(stripped_matches(text, self.pattern), iso.try_cast("date"))


_YEAR = "(?!0000)[0-9]{4}"
ISO = DateFormat("iso", _YEAR + "-[0-9]{2}-[0-9]{2}")
DAY_FIRST = DateFormat("day_first", "([0-9]{2})/([0-9]{2})/(" + _YEAR + ")", "$3-$2-$1")
ISO_TIME = DateFormat(
    "iso_time", f"({ISO.pattern}) (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]", "$1"
)
KNOWN_DATE_FORMATS = (ISO, DAY_FIRST, ISO_TIME)


def is_missing_token(text: Column | str) -> Column:
    """Check whether the text exactly matches a missing-value token. Returns null for null input."""
    return as_column(text).isin(*MISSING_TOKENS)


def null_if_missing(text: Column | str) -> Column:
    """Replace missing-value tokens with null. Other values keep their case and whitespace."""
    return F.when(~is_missing_token(text), as_column(text))


def parse_date(text: Column | str, formats: Sequence[DateFormat] = (ISO,)) -> Column:
    """Parse a date with the first matching format in ``formats``, returning null if none matches."""
    return F.coalesce(*(date_format.parse(text) for date_format in formats))


def parse_date_strict(
    text: Column | str, formats: Sequence[DateFormat] = (ISO,)
) -> Column:
    """Parse like `parse_date`, but fail the query if the text is neither missing nor a valid date."""
    parse_error = F.raise_error(F.concat(F.lit("Not a date: "), as_column(text)))
    return F.when(
        ~is_missing_token(text), F.coalesce(parse_date(text, formats), parse_error)
    )


def date_format_name(text: Column | str, formats: Sequence[DateFormat]) -> Column:
    """Return the name of the format that `parse_date` uses for the text, or null if none matches."""
    return F.coalesce(
        *(F.when(fmt.parse(text).isNotNull(), fmt.name) for fmt in formats)
    )


def parse_amount(text: Column | str) -> Column:
    """Parse an amount with an optional minus sign, up to 16 integer digits and up to two after a decimal point."""
    return F.when(
        stripped_matches(text, r"-?[0-9]{1,16}(?:\.[0-9]{1,2})?"),
        strip(text).try_cast(AMOUNT_TYPE),
    )


def parse_id(text: Column | str) -> Column:
    """Parse an id of up to 18 digits. ``12.0`` is read as 12, as spreadsheets export columns with nulls as floats."""
    return parse_integer(text, "[0-9]{1,18}")


def parse_integer(text: Column | str, digits: str = "-?[0-9]+") -> Column:
    """Parse a 64-bit integer that matches the ``digits`` regex, optionally followed by ``.0``."""
    integer_part = F.substring_index(strip(text), ".", 1)
    return F.when(
        stripped_matches(text, digits + r"(?:\.0)?"), integer_part.try_cast("bigint")
    )


def parse_feed_fields(date_formats: Sequence[DateFormat] = (ISO,)) -> dict[str, Column]:
    """Return the parsing expression for each of the feed's text fields, keyed by column name."""
    return {
        **{name: null_if_missing(name) for name in (*CUSTOMER_FIELDS, "status_pedido")},
        "data_venda": parse_date("data_venda", date_formats),
        "valor_venda": parse_amount("valor_venda"),
    }
