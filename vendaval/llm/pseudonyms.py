"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is detected by regex, validated, and encrypted to a valid value of the same format: a card number maps to a
card number with a correct check digit, and a date to a date. For a given key, the mapping is one-to-one and consistent
across documents and notations, which preserves referential integrity. It requires neither a lookup table nor a
shuffle.
"""

import string
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendaval.llm.columns import let, temp_column_name
from vendaval.llm.feistel import permute

# The supported date range, 1900-01-01 to 2099-08-04, spans 270 * 270 days.
_EPOCH_DATE = date(1900, 1, 1)
_DAY_RADIX = 270
# Supported date formats. Slash-separated dates are parsed as month-first only if day-first parsing fails.
_DATE_FORMATS = (
    *(
        "yyyy-MM-dd",
        "yyyy/MM/dd",
        "dd.MM.yyyy",
        "dd-MM-yyyy",
        "dd/MM/yyyy",
        "MM/dd/yyyy",
    ),
    *("d.M.yyyy", "d-M-yyyy", "d/M/yyyy", "M/d/yyyy"),
    *("d MMMM yyyy", "d MMM yyyy", "MMMM d, yyyy", "MMM d, yyyy"),
)
# Matches English month names by their three-letter prefix.
_MONTH_PATTERN = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
# Maps each IBAN length to the country codes that use it.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
# Each character in an email's local part is encrypted within its own alphabet. Other characters are left unchanged.
_ALPHABETS = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")


class PiiFormat(NamedTuple):
    """A type of PII. Its ``pattern`` is only tried at positions not preceded by a letter, digit or underscore.

    ``replace`` takes the matched text and a key, and returns the pseudonym, or null if the match fails validation.
    """

    kind: str
    pattern: str
    replace: Callable[[Column, Column], Column]


def _pseudonymize_card(found: Column, key: Column) -> Column:
    """Pseudonymize a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""

    def encrypt(digits: Column) -> Column:
        account = _permute_digits(F.slice(digits, 2, F.size(digits) - 2), key)
        new_digits = let(
            F.concat(F.slice(digits, 1, 1), account),
            lambda payload: F.array_append(
                payload, F.pmod(-_luhn_sum(F.array_append(payload, 0)), F.lit(10))
            ),
        )
        return F.when(_luhn_sum(digits) % 10 == 0, _replace_digits(found, new_digits))

    return let(_extract_digits(found), encrypt)


def _pseudonymize_iban(found: Column, key: Column) -> Column:
    """Pseudonymize an IBAN, preserving its country code and letters and recomputing its two check digits."""
    country = F.left(found, F.lit(2))
    bban = F.substr(found, F.lit(5))

    def build_iban(account: Column) -> Column:
        chars = F.regexp_extract_all(
            F.concat(account, country, F.lit("00")), F.lit(r"\w"), 0
        )
        values = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))
        remainder = F.aggregate(
            values,
            F.lit(0),
            lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    new_bban = _replace_digits(
        bban,
        let(
            _extract_digits(bban),
            lambda digits: _permute_digits(digits, F.concat(key, country)),
        ),
    )
    return F.when(build_iban(bban) == found, let(new_bban, build_iban))


def _pseudonymize_cpf(found: Column, key: Column) -> Column:
    """Pseudonymize a Brazilian CPF, encrypting its nine base digits and recomputing its two mod-11 check digits."""

    def append_check_digit(digits: Column) -> Column:
        weighted = F.transform(
            F.reverse(digits),
            lambda digit, index_from_right: digit * (index_from_right + 2),
        )
        return F.array_append(digits, _array_sum(weighted) * 10 % 11 % 10)

    def build_cpf(payload: Column) -> Column:
        return _replace_digits(
            found, let(let(payload, append_check_digit), append_check_digit)
        )

    def encrypt(payload: Column) -> Column:
        return F.when(
            build_cpf(payload) == found, build_cpf(_permute_digits(payload, key))
        )

    return let(F.slice(_extract_digits(found), 1, 9), encrypt)


def _pseudonymize_phone(found: Column, key: Column) -> Column:
    """Encrypt the last ten digits, so that a phone number maps consistently with or without its country code."""

    def encrypt(digits: Column) -> Column:
        prefix_length = F.greatest(
            F.size(digits) - 10, found.startswith("+").cast("int")
        )
        new_digits = F.concat(
            F.slice(digits, 1, prefix_length),
            _permute_digits(F.slice(digits, prefix_length + 1, 10), key),
        )
        return F.when(F.size(digits).between(8, 15), _replace_digits(found, new_digits))

    return let(_extract_digits(found), encrypt)


def _pseudonymize_ssn(found: Column, key: Column) -> Column:
    """Pseudonymize a US SSN. All-zero fields and the area numbers 666 and 900-999 are excluded as never issued."""
    area, group, serial = (F.split(found, "-")[index].cast("int") for index in range(3))
    ranks = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    pseudonym = let(
        permute(ranks, F.lit([898, 99, 9999]), key),
        lambda permuted: F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        ),
    )
    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), pseudonym
    )


def _pseudonymize_ip_address(found: Column, key: Column) -> Column:
    """Pseudonymize an IPv4 address, preserving each octet's digit count and leading zeros."""
    fields = F.split(found, r"\.")

    def encrypt(octets: Column) -> Column:
        lower_bounds = F.transform(
            octets,
            lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        radices = F.transform(
            octets,
            lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        ranks = permute(
            F.zip_with(octets, lower_bounds, lambda octet, bound: octet - bound),
            radices,
            key,
        )
        new_octets = F.zip_with(
            ranks, lower_bounds, lambda rank, bound: (rank + bound).cast("string")
        )
        padded = F.zip_with(
            new_octets, fields, lambda octet, field: F.lpad(octet, F.length(field), "0")
        )
        return F.when(F.array_max(octets) <= 255, F.array_join(padded, "."))

    return let(fields.cast("array<int>"), encrypt)


def _pseudonymize_date(found: Column, key: Column) -> Column:
    """Pseudonymize a date, preserving its format. The length may change if it has a month name or no zero padding."""

    def try_parse(date_format: str) -> Column:
        day = F.datediff(F.try_to_date(found, date_format), F.lit(_EPOCH_DATE))
        return F.when(
            day.between(0, _DAY_RADIX**2 - 1),
            F.struct(day.alias("day"), F.lit(date_format).alias("notation")),
        )

    def encrypt(parsed: Column) -> Column:
        day_digits = F.array(
            F.floor(parsed["day"] / _DAY_RADIX), parsed["day"] % _DAY_RADIX
        )
        day = let(
            permute(day_digits, F.lit([_DAY_RADIX] * 2), key),
            lambda permuted: permuted[0] * _DAY_RADIX + permuted[1],
        )
        pseudonym = F.call_function(
            "date_format", F.date_add(F.lit(_EPOCH_DATE), day), parsed["notation"]
        )
        return F.when(parsed.isNotNull(), pseudonym)

    return let(F.coalesce(*map(try_parse, _DATE_FORMATS)), encrypt)


def _pseudonymize_email(found: Column, key: Column) -> Column:
    """Encrypt an email's local part case-insensitively. The domain is preserved and included in the key."""
    local_chars = F.split(F.substring_index(found, "@", 1), "")
    domain = F.substring_index(found, "@", -1)

    def get_alphabet(char: Column) -> Column:
        candidates = (
            F.when(F.lit(alphabet).contains(F.lower(char)), alphabet)
            for alphabet in _ALPHABETS
        )
        return F.coalesce(*candidates, F.lower(char))

    def encrypt(alphabets: Column) -> Column:
        ranks = F.zip_with(
            local_chars,
            alphabets,
            lambda char, alphabet: F.position(F.lower(char), alphabet) - 1,
        )
        permuted = permute(
            ranks,
            F.transform(alphabets, lambda alphabet: F.length(alphabet)),
            F.concat_ws("@", key, F.lower(domain)),
        )
        new_chars = F.zip_with(
            permuted,
            alphabets,
            lambda rank, alphabet: F.substring(alphabet, rank + 1, 1),
        )
        case_restored = F.zip_with(
            new_chars,
            local_chars,
            lambda new, old: F.when(old == F.lower(old), new).otherwise(F.upper(new)),
        )
        return F.concat_ws("@", F.array_join(case_restored, ""), domain)

    return let(F.transform(local_chars, get_alphabet), encrypt)


def _build_number_pattern(pattern: str) -> str:
    """Add boundary checks to ``pattern`` so that it does not match inside a word or a longer number."""
    return rf"(?=[\d+(])(?<![\p{{L}}\d_])(?<!\d[.-])(?:{pattern})(?![.-]\d)(?!(?!T\d\d:)[\p{{L}}\d_])"


def _build_capitalized_pattern(pattern: str) -> str:
    """Restrict ``pattern`` to matches that start with an uppercase letter and are not part of a longer word."""
    return rf"(?=[A-Z])(?<![\p{{L}}\d_])(?:{pattern})(?![\p{{L}}\d_])"


_IBAN_PATTERN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES.items()
)
_DIGITS_FIRST_DATE_PATTERN = (
    rf"\d{{4}}[-/]\d\d[-/]\d\d|\d\d?(?:[./-]\d\d?[./-]| {_MONTH_PATTERN} )(?:19|20)\d\d"
)
_MONTH_FIRST_DATE_PATTERN = rf"{_MONTH_PATTERN} \d\d?, (?:19|20)\d\d(?![./-]\d)"

PII_FORMATS = (
    PiiFormat(
        "email",
        r"(?<![\p{L}\d_.%+-])[\p{L}\d_.%+-]{1,254}+@[\p{L}\d-]{1,63}+(?:\.[\p{L}\d-]{1,63}+){1,16}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "card",
        _build_number_pattern(
            r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}"
        ),
        _pseudonymize_card,
    ),
    PiiFormat(
        "bank_account", _build_capitalized_pattern(_IBAN_PATTERN), _pseudonymize_iban
    ),
    PiiFormat(
        "taxpayer",
        _build_number_pattern(r"\d{3}\.\d{3}\.\d{3}-\d\d"),
        _pseudonymize_cpf,
    ),
    PiiFormat(
        "social_security", _build_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn
    ),
    PiiFormat(
        "date",
        f"{_build_number_pattern(_DIGITS_FIRST_DATE_PATTERN)}|{_build_capitalized_pattern(_MONTH_FIRST_DATE_PATTERN)}",
        _pseudonymize_date,
    ),
    PiiFormat(
        "ip_address",
        _build_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"),
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "phone",
        _build_number_pattern(
            r"(?:\+\d{1,3}[ .-]?|1-)?(?:\(\d{2,3}\) ?\d{3,5}|\d{3}[.-]\d{3})[ .-]\d{4}|\+[1-9](?:[ .-]?\d){7,14}"
        ),
        _pseudonymize_phone,
    ),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    text: str = "text",
    formats: Sequence[PiiFormat] = PII_FORMATS,
) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, and add ``n_replaced`` and the sorted ``kinds`` of PII replaced.

    All other text is preserved, including matches that fail validation. Null text stays null, with no replacements.
    Each row is processed independently, in time linear in its length, so duplicate rows get identical results.
    Anyone with ``key`` can reverse the pseudonyms, and the key appears in query plans unless it is redacted with
    ``spark.sql.redaction.string.regex``.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    alternatives = "|".join(f"(?:{pii_format.pattern})" for pii_format in formats)
    # Most positions are inside a word, where a single lookbehind avoids trying every format.
    pii_pattern = rf"(?<![\p{{L}}\d_])(?:{alternatives})"
    original = F.col(text)

    def pseudonymize_match(found: Column) -> Column:
        def try_format(pii_format: PiiFormat) -> Column:
            pseudonym = pii_format.replace(found, F.lit(f"{key}|{pii_format.kind}"))
            match_result = F.struct(
                F.lit(pii_format.kind).alias("kind"),
                pseudonym.alias("pseudonym"),
                found.alias("found"),
            )
            return F.when(found.rlike(rf"\A(?:{pii_format.pattern})\z"), match_result)

        fallback = F.struct(
            F.lit(None).alias("kind"),
            F.lit(None).alias("pseudonym"),
            found.alias("found"),
        )
        return F.coalesce(*map(try_format, formats), fallback)

    def apply_replacements(matches: Column) -> Column:
        segments = F.zip_with(
            F.split(original, pii_pattern),
            matches,
            lambda prefix, match: F.concat(
                prefix, F.coalesce(match["pseudonym"], match["found"], F.lit(""))
            ),
        )
        kinds = F.filter(matches, lambda match: match["pseudonym"].isNotNull())["kind"]
        pseudonymized = F.when(F.size(kinds) > 0, F.array_join(segments, "")).otherwise(
            original
        )
        return F.struct(pseudonymized.alias("text"), kinds.alias("kinds"))

    candidates = F.coalesce(
        F.regexp_extract_all(original, F.lit(pii_pattern), 0), F.array()
    )
    result_col = temp_column_name("rewritten")
    result = F.col(result_col)
    columns = {
        text: result["text"],
        "n_replaced": F.size(result["kinds"]),
        "kinds": F.sort_array(F.array_distinct(result["kinds"])),
    }
    return (
        docs.withColumn(
            result_col,
            let(F.transform(candidates, pseudonymize_match), apply_replacements),
        )
        .withColumns(columns)
        .drop(result_col)
    )


def _extract_digits(found: Column) -> Column:
    return F.regexp_extract_all(found, F.lit(r"\d"), 0).cast("array<int>")


def _permute_digits(digits: Column, key: Column) -> Column:
    return permute(digits, F.array_repeat(F.lit(10), F.size(digits)), key)


def _replace_digits(found: Column, digits: Column) -> Column:
    """Replace the digits in the matched text with ``digits``, preserving the separators."""
    segments = F.zip_with(
        F.split(found, r"\d"),
        digits,
        lambda separator, digit: F.concat_ws("", separator, digit.cast("string")),
    )
    return F.array_join(segments, "")


def _luhn_sum(digits: Column) -> Column:
    def apply_weight(digit: Column, index_from_right: Column) -> Column:
        return (
            F.when(index_from_right % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return _array_sum(F.transform(F.reverse(digits), apply_weight))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)
