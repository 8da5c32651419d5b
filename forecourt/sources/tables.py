"""Read query inputs from a folder with one ``<table>.parquet`` file or folder per table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import ADDRESSES, CUSTOMERS, LOAD_ID, SALES, VISITS
from forecourt.sources.dictionary import RegionDictionary
from forecourt.sources.files import literal_path

CATALOG_PREFIX = "catalog:"
ADDRESS_DROPS_TABLE = "address_drops"


class Tables:
    """Reads tables from a folder or, given ``catalog:<database>``, from a warehouse."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.source = str(source).rstrip("/")

    def read(self, name: str) -> DataFrame:
        if self.source.startswith(CATALOG_PREFIX):
            database = self.source.removeprefix(CATALOG_PREFIX)
            return self.spark.table(f"`{database}`.`{name}`").drop(LOAD_ID)
        return self.spark.read.parquet(f"{literal_path(self.source)}/{name}.parquet")

    def stream(self, name: str) -> DataFrame:
        """Read a table's Parquet files as a streaming DataFrame. Requires a folder source."""
        if self.source.startswith(CATALOG_PREFIX):
            raise ValueError("Streams watch a folder of Parquet files, not a warehouse")
        # The streaming file source only accepts a single file if its path is a glob pattern.
        pattern = f"{literal_path(self.source)}/{{{name}.parquet}}"
        return self.spark.readStream.schema(self.read(name).schema).parquet(pattern)

    @cached_property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS.name)

    @cached_property
    def sales(self) -> DataFrame:
        return self.read(SALES.name)

    @cached_property
    def visits(self) -> DataFrame:
        return self.read(VISITS.name)

    @cached_property
    def addresses(self) -> DataFrame:
        return self.read(ADDRESSES.name)

    @cached_property
    def drops(self) -> DataFrame:
        """Raw rows from the pending daily address files, with ``file_date``."""
        return self.read(ADDRESS_DROPS_TABLE)

    @cached_property
    def landing_files(self) -> DataFrame:
        """One row per landing file: ``file_id``, ``folder``, ``file_name``, ``header_line``."""
        return self.read("landing_files")

    @cached_property
    def landing_records(self) -> DataFrame:
        """Unparsed records from the landing files: ``record_id``, ``file_id``, ``record_text``."""
        return self.read("landing_records")

    def dictionary(self, abbreviations: bool = False) -> RegionDictionary:
        abbreviations_df = self.read("city_abbreviations") if abbreviations else None
        return RegionDictionary.from_tables(
            self.read("region_keywords"), abbreviations_df
        )
