"""The region dictionary: keyword lists for cities and provinces, and city abbreviations."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from forecourt.sources.files import read_first_bytes

REGION_COLUMNS = ("city", "province")
ABBREVIATIONS_KEY = "abbreviate_map"

# The dictionary is embedded in every task's plan, so its size is validated on read.
MAX_ENTRIES = 20_000
MAX_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class RegionDictionary:
    """Named keyword lists, each in order of precedence. A null entry is an unused position.

    The keys in the JSON document are easy to misread: ``city`` and ``province`` list the
    directions, while ``city_prefix`` and ``province_prefix`` list the base names.
    """

    lists: Mapping[str, Sequence[str | None]]
    abbreviations: Mapping[str, str] = field(default_factory=dict)

    @staticmethod
    def list_names(column: str) -> tuple[str, str]:
        """Return the keys of the base name list and direction list for a region column."""
        return f"{column}_prefix", column

    def keywords(self, list_name: str) -> list[str]:
        return [word for word in self.lists.get(list_name, ()) if word]

    def bases(self, column: str) -> list[str]:
        return self.keywords(self.list_names(column)[0])

    def directions(self, column: str) -> list[str]:
        return self.keywords(self.list_names(column)[1])

    def entries(self) -> list[tuple[str, int, str]]:
        """Return all (list name, position, keyword) entries, abbreviations in code point order."""
        lists = [*self.lists.items(), (ABBREVIATIONS_KEY, sorted(self.abbreviations))]
        return [
            (name, position, word)
            for name, words in lists
            for position, word in enumerate(words)
            if word is not None
        ]

    def to_json(self) -> str:
        document = {**self.lists, ABBREVIATIONS_KEY: dict(self.abbreviations)}
        return json.dumps(document, ensure_ascii=False, indent=2)

    @classmethod
    def from_json(cls, spark: SparkSession, path: str) -> RegionDictionary:
        """Load a UTF-8 JSON object containing named keyword lists and ``abbreviate_map``."""
        content = read_first_bytes(spark, path, MAX_BYTES + 1)
        if len(content) > MAX_BYTES:
            raise ValueError(
                f"The region dictionary {path} is larger than {MAX_BYTES} bytes"
            )
        lists = json.loads(content)
        abbreviations = lists.pop(ABBREVIATIONS_KEY, {})
        if invalid_keys := [
            name for name, words in lists.items() if not isinstance(words, list)
        ]:
            raise ValueError(
                f"In the region dictionary {path}, {invalid_keys} must be lists"
            )
        return cls(lists, abbreviations)

    @classmethod
    def from_tables(
        cls, keywords: DataFrame, abbreviations: DataFrame | None = None
    ) -> RegionDictionary:
        """Load from rows of (list_name, list_pos, keyword) and (abbreviation, full_name)."""
        words_by_list: dict[str, dict[int, str]] = {}
        for row in _collect_entries(keywords):
            words_by_list.setdefault(row.list_name, {})[row.list_pos] = row.keyword
        lists = {
            name: [words.get(position) for position in range(max(words) + 1)]
            for name, words in sorted(words_by_list.items())
        }
        abbreviation_rows = (
            [] if abbreviations is None else _collect_entries(abbreviations)
        )
        return cls(
            lists, {row.abbreviation: row.full_name for row in abbreviation_rows}
        )


# Default Indonesian directions, base names and city abbreviations, used when no file is given.
_DIRECTIONS = ("SELATAN", "BARAT", "TIMUR", "PUSAT", "UTARA")
INDONESIA_DICTIONARY = RegionDictionary(
    {
        "city": _DIRECTIONS,
        "city_prefix": ("TANGERANG", "JAKARTA", "BANDUNG", "PEKALONGAN", "MAGELANG"),
        "province": _DIRECTIONS,
        "province_prefix": (
            "JAWA",
            "SUMATERA",
            "KALIMANTAN",
            "SULAWESI",
            "PAPUA",
            "NUSA TENGGARA",
            "MALUKU",
        ),
    },
    {
        "TANGSEL": "TANGERANG SELATAN",
        "JAKPUS": "JAKARTA PUSAT",
        "JAKSEL": "JAKARTA SELATAN",
        "JAKBAR": "JAKARTA BARAT",
        "JAKTIM": "JAKARTA TIMUR",
        "JAKUT": "JAKARTA UTARA",
    },
)


def load_dictionary(spark: SparkSession, path: str | None) -> RegionDictionary:
    """Load a dictionary from JSON, or return :data:`INDONESIA_DICTIONARY` if no path is given."""
    return RegionDictionary.from_json(spark, path) if path else INDONESIA_DICTIONARY


def _collect_entries(table: DataFrame) -> list[Row]:
    rows = table.take(MAX_ENTRIES + 1)
    if len(rows) > MAX_ENTRIES:
        raise ValueError(f"A region dictionary may have at most {MAX_ENTRIES} entries")
    return rows
