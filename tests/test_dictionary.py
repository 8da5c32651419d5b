import pytest

from forecourt.session import create_small_df
from forecourt.sources import dictionary
from forecourt.sources.dictionary import RegionDictionary, load_dictionary

KEYWORD_SCHEMA = "list_name string, list_pos int, keyword string"


def test_json_round_trip_preserves_order_gaps_and_accents(spark, tmp_path):
    rows = [
        ("city", 3, "É"),
        ("city", 0, "Z"),
        *[("long", n, f"WORD {n}") for n in range(1000)],
    ]
    abbreviations_df = create_small_df(
        spark, [("B", "BB"), ("A", "AA")], "abbreviation string, full_name string"
    )
    original = RegionDictionary.from_tables(
        create_small_df(spark, rows, KEYWORD_SCHEMA), abbreviations_df
    )
    (tmp_path / "regions.json").write_text(original.to_json(), encoding="utf-8")

    loaded = load_dictionary(spark, str(tmp_path / "regions.json"))
    assert loaded == original
    assert loaded.directions("city") == ["Z", "É"] and loaded.bases("city") == []
    assert sorted(loaded.entries()) == sorted(
        [*rows, ("abbreviate_map", 0, "A"), ("abbreviate_map", 1, "B")]
    )


def test_rejects_oversized_dictionary_instead_of_truncating(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dictionary, "MAX_ENTRIES", 1)
    monkeypatch.setattr(dictionary, "MAX_BYTES", 10)
    (tmp_path / "regions.json").write_text('{"city": ["A", "B"]}')
    with pytest.raises(ValueError, match="larger"):
        load_dictionary(spark, str(tmp_path / "regions.json"))
    with pytest.raises(ValueError, match="at most"):
        RegionDictionary.from_tables(
            create_small_df(spark, [("a", 0, "A"), ("a", 1, "B")], KEYWORD_SCHEMA)
        )


def test_rejects_string_in_place_of_keyword_list(spark, tmp_path):
    (tmp_path / "regions.json").write_text('{"city": "BARAT"}')
    with pytest.raises(ValueError, match="must be lists"):
        load_dictionary(spark, str(tmp_path / "regions.json"))
