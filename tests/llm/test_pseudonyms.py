import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.llm.prose import (
    assert_clashing_columns_preserved,
    assert_no_python_or_cartesian_nodes,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_table
from vendaval.llm import queries
from vendaval.llm.feistel import permute
from vendaval.llm.pseudonyms import pseudonymize

# All numbers and addresses in this file are synthetic. Each list holds the same value in different formats.
PII_SAMPLES_BY_KIND = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    "phone": ["+1 (202) 555-0143", "(202) 555-0143", "202.555.0143", "+12025550143"],
    "bank_account": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "taxpayer": ["123.456.789-09"],
    "social_security": ["219-09-9999"],
    "date": ["2020-02-29", "29.02.2020", "29/02/2020", "02/29/2020"],
    "ip_address": ["192.0.2.44"],
    "email": ["ana.lima7@loja.example", "ANA.LIMA7@LOJA.EXAMPLE"],
}
INVALID_PII_TEXT = "4111111111111112, 666-09-9999, 2021-02-29, 300.1.2.3, 1.2.3.4.5, x4111111111111111, v3.11, 2020, a@b"
FAILED_VALIDATION_TEXT = "GB83 WEST 1234 5698 7654 32, 123.456.789-10, February 30, 2020, 3 Marches 2020, 31/4/2020, May 2020"
PII_SAMPLES = [
    (kind, value) for kind, values in PII_SAMPLES_BY_KIND.items() for value in values
]
PII_FREE_TEXTS = [
    None,
    "",
    " \n",
    INVALID_PII_TEXT,
    FAILED_VALIDATION_TEXT,
    generate_text(50_000, 1),
    "9" * 100_000,
    "a." * 100_000,
]


@pytest.fixture(scope="module")
def rewritten(spark):
    texts = [
        *(f"é <{value}>." for _, value in PII_SAMPLES),
        *PII_FREE_TEXTS,
        "192.0.2.44 and " * 2000,
    ]
    result = pseudonymize(
        with_clashing_columns(documents(spark, [*enumerate(texts), (0, texts[0])])),
        "test key",
    )
    assert_no_python_or_cartesian_nodes(result)
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    assert_clashing_columns_preserved(rows)
    assert rows[0] == rows[1]
    return rows[1:]


def extract_pseudonyms(rows, kind):
    return [
        row.text[3:-2]
        for row, (sample_kind, _) in zip(rows, PII_SAMPLES)
        if sample_kind == kind
    ]


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(number))
        )
        % 10
        == 0
    )


def test_replaces_every_value_and_preserves_its_format(rewritten):
    def to_format_mask(text):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", text)))

    for row, (kind, value) in zip(rewritten, PII_SAMPLES):
        assert (row.n_replaced, row.kinds) == (1, [kind])
        assert value not in row.text and to_format_mask(row.text) == to_format_mask(
            f"é <{value}>."
        )


def test_pseudonyms_are_valid_and_consistent_across_formats(rewritten):
    (card,) = {
        re.sub(r"\D", "", value) for value in extract_pseudonyms(rewritten, "card")
    }
    assert card[0] == "4" and passes_luhn(card)
    assert (
        len(
            {
                re.sub(r"\D", "", value)[-10:]
                for value in extract_pseudonyms(rewritten, "phone")
            }
        )
        == 1
    )
    assert len({value.lower() for value in extract_pseudonyms(rewritten, "email")}) == 1
    iso_date, *other_dates = extract_pseudonyms(rewritten, "date")
    assert other_dates == [
        date.fromisoformat(iso_date).strftime(fmt)
        for fmt in ("%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y")
    ]
    (address,) = extract_pseudonyms(rewritten, "ip_address")
    assert (
        max(map(int, address.split("."))) <= 255
        and rewritten[-1].text == f"{address} and " * 2000
    )


def test_account_and_taxpayer_pseudonyms_have_valid_check_digits(rewritten):
    (iban,) = {
        value.replace(" ", "")
        for value in extract_pseudonyms(rewritten, "bank_account")
    }
    assert (iban[:2], iban[4:8]) == ("GB", "WEST")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    digits = [
        int(digit)
        for digit in re.findall(r"\d", *extract_pseudonyms(rewritten, "taxpayer"))
    ]
    for length in (9, 10):
        remainder = (
            sum(
                digit * weight
                for digit, weight in zip(digits, range(length + 1, 1, -1))
            )
            % 11
        )
        assert digits[length] == (0 if remainder < 2 else 11 - remainder)


def test_month_name_and_unpadded_dates_get_consistent_pseudonyms(spark):
    def format_date_variants(value):
        unpadded = [f"{value.day}{sep}{value.month}{sep}{value.year}" for sep in "./-"]
        return "; ".join(
            [
                value.isoformat(),
                *unpadded,
                f"{value.day} {value:%B %Y}",
                f"{value:%b} {value.day}, {value.year}",
            ]
        )

    (row,) = pseudonymize(
        documents(spark, [(1, format_date_variants(date(1990, 3, 7)))]), "test key"
    ).collect()
    pseudonym = date.fromisoformat(row.text[:10])
    assert pseudonym != date(1990, 3, 7) and (row.text, row.n_replaced) == (
        format_date_variants(pseudonym),
        6,
    )


def test_adjacent_words_do_not_prevent_pii_detection(spark):
    text = "Paid 3 May 4111 1111 1111 1111 into ES91 2100 0418 4502 0005 1332 EUR 20"
    (row,) = pseudonymize(documents(spark, [(1, text)]), "test key").collect()
    assert row.kinds == ["bank_account", "card"]
    assert row.text.startswith("Paid 3 May 4") and row.text.endswith(" EUR 20")


def test_texts_without_valid_pii_are_unchanged(rewritten):
    actual = [
        (row.text, row.n_replaced, row.kinds)
        for row in rewritten[len(PII_SAMPLES) : -1]
    ]
    assert actual == [(text, 0, []) for text in PII_FREE_TEXTS]


def test_feistel_network_is_a_key_dependent_permutation(spark):
    symbols = F.expr("array(id % 7, id div 7 % 10, id div 70)")
    encrypted_cols = (
        permute(symbols, F.lit([7, 10, 13]), F.lit(key)).alias(key) for key in "ab"
    )
    plaintext, cipher_a, cipher_b = zip(
        *spark.range(910).select(symbols, *encrypted_cols).collect()
    )
    assert sorted(plaintext) == sorted(cipher_a) == sorted(cipher_b)
    assert (
        sum(map(list.__eq__, cipher_a, cipher_b)) < 10
        and sum(map(list.__eq__, plaintext, cipher_a)) < 10
    )


def test_query_replaces_all_pii_in_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    pii_pattern = re.compile(
        r"\b\d{16}\b|[\w.]+@\w+|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+"
    )
    texts = {row["doc_id"]: row["text"] for row in read_table(data_dir, "documents")}
    for row in queries.pseudonymized_documents(spark, data_dir).collect():
        values = [
            match
            for match in pii_pattern.findall(texts[row.doc_id])
            if not match.isdigit() or passes_luhn(match)
        ]
        assert not [value for value in values if value in row.text]
        assert len(row.text) == len(texts[row.doc_id]) and (
            values or row.text == texts[row.doc_id]
        )


def test_empty_table_and_missing_key(spark):
    assert pseudonymize(documents(spark, []), "test key").collect() == []
    with pytest.raises(ValueError):
        pseudonymize(documents(spark, []), "")
