import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests import line_by_line
from tests.support import configured, table
from vendaval.functions import dates, parsing, status, text, validity


def apply(spark, function, values, dtype="string"):
    return [
        row[0]
        for row in table(spark, f"value {dtype}", *zip(values))
        .select(function("value"))
        .collect()
    ]


def assert_function_outputs(spark, function, cases, dtype="string"):
    assert (
        dict(zip(cases, apply(spark, function, list(cases), dtype), strict=True))
        == cases
    )


@pytest.fixture(scope="module")
def jumbles():
    # Generate random strings of letters, combining marks, symbols and all whitespace characters.
    rng = random.Random(3)
    alphabet = (
        "aBçÉжŁß中-'~!1🌻\N{COMBINING ACUTE ACCENT}\N{ZERO WIDTH SPACE}\x1c" * 2
        + line_by_line.WHITESPACE
    )
    return ["".join(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(3000)]


@pytest.mark.parametrize(
    ("function", "plain"),
    [
        (text.strip, line_by_line.strip),
        (text.fold, line_by_line.fold),
        (text.title_case, line_by_line.title),
        (text.state_code, line_by_line.state_code),
        (text.has_text, lambda value: line_by_line.strip(value) != ""),
        (text.is_padded, lambda value: line_by_line.strip(value) != value),
    ],
)
def test_text_functions_match_python_reference(spark, jumbles, function, plain):
    assert apply(spark, function, jumbles) == [plain(value) for value in jumbles]


def test_name_and_state_normalization(spark):
    names = {
        " JOÃO DA silva": "João Da Silva",
        "ana-maria d'ávila": "Ana-Maria D'Ávila",
        "": "",
        None: None,
    }
    assert_function_outputs(spark, text.title_case, names)
    assert_function_outputs(
        spark,
        text.state_code,
        {" SP ": "SP", "São Paulo": "Sã", "rj": "rj", None: None},
    )


def test_title_case_does_not_truncate_long_strings(spark):
    assert apply(spark, text.title_case, ["ab " * 100_000]) == [
        ("Ab " * 100_000).strip()
    ]


def test_null_tokens_require_exact_match(spark):
    assert_function_outputs(
        spark,
        parsing.null_if_missing,
        {"": None, "NA": None, "None": None, "na": "na", " NA": " NA"},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_unparseable_values_become_null(spark, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        invalid = [
            "2025-02-29",
            "0000-01-01",
            "2025-8-5",
            "2025-08",
            "05/08/2025",
            "2025-08-05 10:00:00",
            None,
        ]
        valid = {"\xa02024-02-29\n": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
        assert_function_outputs(
            spark, parsing.parse_date, valid | dict.fromkeys(invalid)
        )

        invalid = [
            "1,50",
            "1e2",
            "+1",
            ".5",
            "1.",
            "1.234",
            "1" * 17,
            "R$ 1",
            "١٢",
            "- 1",
            "inf",
        ]
        valid = {
            "\t-12.5 ": Decimal("-12.50"),
            "9" * 16 + ".99": Decimal("9" * 16 + ".99"),
        }
        assert_function_outputs(
            spark, parsing.parse_amount, valid | dict.fromkeys(invalid)
        )

        invalid = ["12.00", "12.5", "-1", "1" * 19, ""]
        assert_function_outputs(
            spark,
            parsing.parse_id,
            {" 12.0": 12, "9" * 18: 10**18 - 1} | dict.fromkeys(invalid),
        )
        assert_function_outputs(
            spark,
            parsing.parse_integer,
            {"-1": -1, str(2**63 - 1): 2**63 - 1, str(2**63): None},
        )


def test_known_date_formats_ignore_session_time_zone(spark):
    cases = {
        "05/08/2025": date(2025, 8, 5),
        "2018-11-04 00:30:00": date(2018, 11, 4),
        "2025-08-05 24:00:00": None,
    }
    with configured(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        assert_function_outputs(
            spark,
            lambda value: parsing.parse_date(value, parsing.KNOWN_DATE_FORMATS),
            cases,
        )


def test_strict_date_parsing_rejects_invalid_and_allows_missing_values(spark):
    assert_function_outputs(
        spark,
        parsing.parse_date_strict,
        {"2025-08-05": date(2025, 8, 5), "NA": None, None: None},
    )
    with pytest.raises(PySparkException, match="Not a date: ontem"):
        apply(spark, parsing.parse_date_strict, ["ontem"])


def test_status_mapping(spark):
    unmapped = dict.fromkeys(["concluido", "entregue", None])
    cases = {" FINALIZADO\xa0": "entregue", "Em Trânsito": "em transporte"} | unmapped
    assert_function_outputs(spark, status.map_status, cases)
    custom_mapping = {"ok": "entregue"}
    assert_function_outputs(
        spark,
        lambda value: status.map_status(value, custom_mapping),
        {"OK": "entregue", "pendente": None},
    )


def test_validity_checks_never_return_null(spark):
    assert_function_outputs(
        spark,
        validity.email_present,
        {"x": True, " NaN ": False, " ": False, None: False},
    )
    assert_function_outputs(
        spark, validity.email_valid, {"a@b": True, "ab.c": False, None: False}
    )
    assert_function_outputs(spark, text.has_text, {None: False})
    amounts = {
        Decimal(0): True,
        Decimal("-0.01"): False,
        Decimal("100000.01"): True,
        None: False,
    }
    assert_function_outputs(spark, validity.amount_valid, amounts, "decimal(18,2)")


def test_report_window_has_inclusive_start_and_no_upper_bound(spark):
    cases = {date(2025, 7, 31): False, date(2025, 8, 1): True, date(2026, 1, 1): True}
    assert_function_outputs(
        spark,
        lambda day: dates.is_in_report_window(day, date(2025, 8, 8), 7),
        cases,
        "date",
    )


@pytest.mark.parametrize(("hour", "includes_thirtieth_day"), [(0, True), (12, False)])
def test_extract_window_depends_on_time_of_day(spark, hour, includes_thirtieth_day):
    cases = {
        date(2025, 7, 8): False,
        date(2025, 7, 9): includes_thirtieth_day,
        date(2025, 7, 10): True,
    }
    assert_function_outputs(
        spark,
        lambda day: dates.is_in_extract_window(day, datetime(2025, 8, 8, hour)),
        cases,
        "date",
    )


def test_calendar_helpers(spark):
    saturday, sunday, monday = (date(2025, 9, day) for day in (13, 14, 15))
    assert_function_outputs(
        spark,
        dates.week_start,
        {saturday: date(2025, 9, 7), sunday: sunday, monday: sunday},
        "date",
    )
    assert_function_outputs(spark, dates.run_label, {sunday: "14-09-25"}, "date")
    expected_ranges = {saturday: [saturday, sunday], sunday: [sunday], monday: None}
    assert_function_outputs(
        spark, lambda day: dates.date_range(day, F.lit(sunday)), expected_ranges, "date"
    )
