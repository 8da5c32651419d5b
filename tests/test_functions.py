import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions import keywords, labels, parsing, text
from forecourt.functions.csv_text import header_names, split_fields
from forecourt.sources.dictionary import INDONESIA_DICTIONARY
from tests.helpers import assert_maps, evaluate_column_function

hypothesis_settings = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)


def batches_of(strategy):
    return st.lists(strategy, min_size=60, max_size=60)


def test_clean_text_trims_uppercases_and_replaces_newlines(spark):
    cases = {
        "\t jl. melati\nno 7 \n": "JL. MELATI NO 7",
        "a  b": "A  B",
        "a\r\nb": "A\r B",
        "\N{NO-BREAK SPACE}é\N{EM SPACE}": "É",
        "\N{ZERO WIDTH SPACE}a\x1f": "\N{ZERO WIDTH SPACE}A\x1f",
        "straße": "STRASSE",
        "   ": "",
        "": "",
        None: None,
    }
    assert_maps(spark, text.clean_text, cases)


@hypothesis_settings
@given(batches_of(st.text(text.WHITE_SPACE + "aZñß\U0001f3e0", max_size=6)))
def test_clean_text_matches_python_and_is_idempotent(spark, values):
    expected = [
        value.strip(text.WHITE_SPACE).upper().replace("\n", " ") for value in values
    ]
    assert (
        evaluate_column_function(spark, text.clean_text, values + expected)
        == expected + expected
    )


def test_strip_affix_removes_one_prefix_and_one_suffix(spark):
    cases = {
        "P. P. X": "P. X",
        "PX X": "PX X",
        "X, P., P.": "X, P.",
        "X, P.\n": "X, P.\n",
        "P. , P.": "",
        None: None,
    }
    assert_maps(spark, lambda value: text.strip_affix(value, "P. ", ", P."), cases)


def test_fold_matches_accent_insensitive_collation(spark):
    values = [
        "Sélvano",
        "SELVANO",
        "se\N{COMBINING ACUTE ACCENT}lvano",
        "SELVANO ",
        "SEL-VANO",
    ]
    values += ["Việt", "viet", "ñ", "N", "ά", "Α", "straße", "STRASSE", "岚", "舟", ""]
    folded = evaluate_column_function(spark, text.fold, values)

    def collated_matches(value):
        return F.array(
            *[F.collate(value, "UNICODE_CI_AI") == other for other in values]
        )

    matches = [[left == right for right in folded] for left in folded]
    assert matches == evaluate_column_function(spark, collated_matches, values)


def test_fold_removes_only_decomposable_diacritics(spark):
    assert_maps(spark, text.fold, {"Ø": "Ø", "ł": "Ł", "Đ": "Đ", "Й": "И"})


def test_parse_price(spark):
    cases = {"1.250.000": 1_250_000, "1250000": 1_250_000, "12.5": 125, "-1.000": -1000}
    cases |= {" +7 ": 7, "9.223.372.036.854.775.807": 2**63 - 1, "0" * 30 + "1": 1}
    malformed = [
        "1.500,50",
        "Rp 100",
        "",
        ".",
        "-",
        "1 000",
        "\t1",
        "1\n",
        "1e3",
        "١٢",
        "5L",
    ]
    cases |= dict.fromkeys([*malformed, "\x001", "1\x7f", str(2**63), None])
    assert_maps(spark, parsing.parse_price, cases)


def test_parse_birth_date(spark):
    cases = dict.fromkeys(
        ["1987-3-4", "1987/03/04", " 04/03/1987\r\n"], date(1987, 3, 4)
    )
    cases |= {"29/02/2020": date(2020, 2, 29), "1582-10-10": date(1582, 10, 10)}
    cases |= dict.fromkeys(
        ["31/02/2020", "03/14/1987", "04-03-1987", "87-03-04", "0000-01-01"]
    )
    cases |= dict.fromkeys(
        ["1987-03-04 10:00:00", "1987-03/04", "1987", "kosong", "", None]
    )
    assert_maps(spark, parsing.parse_birth_date, cases)


def test_parse_birth_date_rejects_whitespace_when_strip_is_disabled(spark):
    cases = {"1987-03-04": date(1987, 3, 4), " 1987-03-04": None, "1987-03-04\n": None}
    assert_maps(
        spark, lambda value: parsing.parse_birth_date(value, strip=False), cases
    )


@hypothesis_settings
@given(batches_of(st.dates()))
def test_parse_birth_date_round_trips_all_formats(spark, dates):
    formats = ["{0:04}-{1}-{2}", "{0:04}/{1:02}/{2:02}", "{2:02}/{1}/{0:04}"]
    formatted = [fmt.format(d.year, d.month, d.day) for fmt in formats for d in dates]
    assert evaluate_column_function(
        spark, parsing.parse_birth_date, formatted
    ) == dates * len(formats)


def test_birth_date_format_classification(spark):
    cases = {
        None: "missing",
        " none ": "null_token",
        "\t": "null_token",
        "data kosong": "contains_token",
        "1987-03-04 ": "ymd_dash",
        "1987/3/4": "ymd_slash",
        "4/3/1987": "dmy_slash",
        "31/02/2020": "unparsed",
    }
    assert_maps(spark, parsing.birth_date_form, cases)


def test_parse_timestamp_is_strict_except_for_unpadded_hour(spark):
    cases = {"2026-03-08 2:30:00": datetime(2026, 3, 8, 2, 30)}
    cases |= dict.fromkeys(
        ["2026-03-08", "2026-3-8 2:30:00", "2026-03-08T02:30:00", "NULL"]
    )
    cases |= dict.fromkeys(
        ["2026-03-08 24:00:00", "2026-03-08 2:30:60", "2026-03-08 2:30:00.5"]
    )
    assert_maps(spark, parsing.parse_timestamp, cases)
    fractional_cases = {"2026-03-08 2:30:00.5": datetime(2026, 3, 8, 2, 30, 0, 500_000)}
    assert_maps(
        spark,
        lambda value: parsing.parse_timestamp(value, fractions=True),
        fractional_cases,
    )


def test_band_boundaries(spark):
    prices = {
        -1: "LOW",
        250_000_000: "LOW",
        250_000_001: "MEDIUM",
        400_000_000: "MEDIUM",
    }
    prices |= {400_000_001: "HIGH", None: None}
    assert_maps(spark, labels.PRICE_CLASSES.label, prices, "bigint")
    visits = {0: "LOW", 4: "LOW", 5: "MED", 10: "MED", 11: "HIGH"}
    assert_maps(spark, labels.SERVICE_PRIORITIES.label, visits, "int")
    assert labels.SERVICE_PRIORITIES.thresholds == {"MED": 5, "HIGH": 11}


def test_bands_require_ascending_bounds():
    with pytest.raises(ValueError):
        labels.Bands(("A", "B", "C"), (2, 1))


def test_period_labels(spark):
    assert_maps(
        spark, labels.month_label, {date(2024, 12, 31): "2024-12", None: None}, "date"
    )
    assert_maps(spark, labels.year_label, {2025: "2025", 25: "0025", None: None}, "int")


@pytest.mark.parametrize(
    "column, cases",
    [
        (
            "city",
            {
                " Kota Tangerang Selatan ": "TANGERANG SELATAN",
                "Utara, Jakarta": "JAKARTA UTARA",
                "jakartabarat": "JAKARTA BARAT",
                "Bandung / Jakarta Timur": "BANDUNG TIMUR",
                "Magelang\nUtara": "MAGELANG UTARA",
                "Kab. Bandung": "KAB. BANDUNG",
                "Bekasi Barat": "BEKASI BARAT",
                "Jaksel": "JAKSEL",
                None: None,
            },
        ),
        (
            "province",
            {
                "Prov. Nusa Tenggara Timur": "NUSA TENGGARA TIMUR",
                "Papua Barat Daya": "PAPUA BARAT",
                " sumatera  utara": "SUMATERA UTARA",
                "Jawa Tengah": "JAWA TENGAH",
            },
        ),
    ],
)
def test_standardize_region_requires_base_name_and_direction(spark, column, cases):
    keyword_lists = INDONESIA_DICTIONARY.bases(column), INDONESIA_DICTIONARY.directions(
        column
    )
    assert_maps(
        spark,
        lambda raw: keywords.standardize_region(text.clean_text(raw), *keyword_lists),
        cases,
    )


def test_first_listed_keyword_takes_precedence_at_same_position(spark):
    words = ["", "AB", "ABC", "B"]
    assert_maps(
        spark,
        lambda v: keywords.extract_first_keyword(v, words),
        {"ABC": "AB", "C": None},
    )
    cases = {"BABCAB": ["B", "AB", "AB"], "C": [], None: None}
    assert_maps(spark, lambda value: keywords.extract_all_keywords(value, words), cases)


def test_keywords_are_matched_literally(spark):
    words = [f"A{char}B" for char in ".|*\\[({^$ #&-\n'é"] + ["\\E", "\\Q"]
    cases = {word: word for word in words} | {"AXB": None}
    assert_maps(
        spark, lambda value: keywords.extract_first_keyword(value, words), cases
    )


def test_empty_dictionary_matches_nothing(spark):
    assert_maps(
        spark,
        lambda value: keywords.standardize_region(value, [], []),
        {"A": "A", "": ""},
    )
    assert_maps(spark, lambda value: keywords.full_name(value, {}), {"A": None})


def test_abbreviation_expansion_requires_exact_match(spark):
    cases = {"JAKSEL": "JAKARTA SELATAN", "KOTA JAKSEL": None, None: None}
    assert_maps(
        spark,
        lambda value: keywords.full_name(value, INDONESIA_DICTIONARY.abbreviations),
        cases,
    )


@hypothesis_settings
@given(
    batches_of(
        st.lists(st.none() | st.text('a,"\r\n\\ ', max_size=5), min_size=1, max_size=4)
    )
)
def test_split_fields_round_trips_quoted_csv(spark, records):
    def serialize_field(field):
        if field is None or re.fullmatch(r"[a\\ ]+", field):
            return field or ""
        return '"' + field.replace('"', '""') + '"'

    lines = [",".join(map(serialize_field, record)) for record in records]
    assert evaluate_column_function(spark, split_fields, lines) == records


def test_split_fields_handles_very_long_fields(spark):
    field = 'a""' * 100_000
    assert evaluate_column_function(spark, split_fields, [f'1,"{field}"']) == [
        ["1", 'a"' * 100_000]
    ]


def test_header_names(spark):
    assert_maps(spark, header_names, {'ID, Name,,"A,b"': ["id", " name", "", "a,b"]})
