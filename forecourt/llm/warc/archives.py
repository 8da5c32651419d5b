"""Read and write WARC archives of web pages, with payload deduplication."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import settings
from forecourt.llm.expressions import null_to_empty
from forecourt.llm.sieve import join_with_bloom_filter
from forecourt.llm.warc.source import WarcDataSource
from forecourt.operators.skew import lookup, with_group_totals
from forecourt.session import materialize

PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_DIGEST_LABEL = "sha256:"


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str | None = None,
    payloads: bool = True,
    header_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the records matching ``where`` from a file or directory. A corrupt archive fails the read.

    Filters on header columns are pushed down and evaluated before a record's block is read. If
    ``payloads`` is false, no blocks are decoded. ``header_columns``, such as
    ``{"language": "WARC-Identified-Content-Language"}``, exposes additional headers as columns
    that support pushdown. They are null for records without the header.
    """
    _register_data_source(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    options = {
        "partitionBytes": settings.max_partition_bytes(spark),
        "payloads": payloads,
    }
    options["headerColumns"] = json.dumps(dict(header_columns or {}))
    records_df = spark.read.format(WarcDataSource.name()).options(**options).load(path)
    # Spark caches one set of pushed filters per load and would apply it to every later use of this
    # DataFrame. A nondeterministic filter blocks further pushdown, so only ``where`` is pushed.
    pushdown_barrier = F.spark_partition_id() >= 0
    return (records_df if where is None else records_df.filter(where)).filter(
        pushdown_barrier
    )


def write_warc(records_df: DataFrame, path: str, **options: object) -> None:
    """Append records to a directory. ``record_type``, ``record_id`` and ``date`` are required."""
    _register_data_source(records_df.sparkSession)
    records_df.write.format(WarcDataSource.name()).options(**options).mode(
        "append"
    ).save(path)


def archive_pages(
    pages_df: DataFrame,
    path: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 100,
) -> None:
    """Write one WARC record per row of ``pages_df`` (``page_id``, ``url``, ``html``).

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among pages with identical
    payloads of at least ``min_revisit_bytes``, the smallest id is written as a response and the
    rest as revisits of it. A page with a null id is always a response. The URL header is omitted
    for null URLs, duplicate rows produce duplicate records, and other columns are ignored.

    Payloads are compared by digest. Only the payloads of candidate revisits are shuffled.
    """
    payload = null_to_empty(F.col("html")).cast("binary")
    rank = F.col("page_id").cast("long").alias("rank")
    key = F.struct(rank, F.sha2(payload, 256).alias("digest"))
    pages_df = pages_df.select(key.alias("key"), "url", payload.alias("payload"))

    eligible_df = pages_df.filter(F.length("payload") >= min_revisit_bytes).filter(
        "key.rank IS NOT NULL"
    )
    digests_df = eligible_df.select(
        "key", "key.digest", _record_id().alias("record_id")
    )
    first_record = F.min(F.struct("key.rank", "record_id"))
    revisits_df = materialize(
        with_group_totals(
            materialize(digests_df, "payload-digests"),
            ["digest"],
            {"first": first_record},
        )
        .filter("key.rank > first.rank")
        .select("key", F.col("first.record_id").alias("refers_to"))
        .distinct(),
        "revisits",
    )

    is_revisit = F.col("refers_to").isNotNull()
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    headers = {
        PAGE_ID_HEADER: F.col("key.rank").cast("string"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    records_df = join_with_bloom_filter(pages_df, revisits_df, "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id().alias("record_id"),
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit(_DIGEST_LABEL), "key.digest").alias("payload_digest"),
        "refers_to",
        F.map_from_arrays(F.lit(list(headers)), F.array(*headers.values())).alias(
            "headers"
        ),
        F.concat(F.lit(_HTTP_HEAD), F.length("payload").cast("string")).alias(
            "http_head"
        ),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    write_warc(records_df, path)


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the pages written by :func:`archive_pages`, resolving revisit records.

    Each record yields ``page_id``, ``url``, ``html``, ``record_type`` and, for revisits, the
    original page id in ``refers_to``. ``payload_bytes`` and ``payload_digest`` are computed from
    the bytes read. If a revisit's response is not in the directory, the fields it supplies are null.
    """

    def read_pages(
        record_type: str, *columns: Column | str, payloads: bool
    ) -> DataFrame:
        records_df = read_warc(
            spark, path, F.col("record_type") == record_type, payloads
        )
        page_id = F.col("headers")[PAGE_ID_HEADER.lower()].cast("long").alias("page_id")
        return records_df.select(
            page_id, F.col("target_uri").alias("url"), "record_type", *columns
        )

    content_columns = {
        "html": F.col("payload").cast("string"),
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    aliased_columns = [column.alias(name) for name, column in content_columns.items()]
    responses_df = read_pages("response", "record_id", *aliased_columns, payloads=True)
    revisits_df = read_pages(
        "revisit", F.col("refers_to").alias("record_id"), payloads=False
    )
    revisits_df = materialize(revisits_df, "revisit-records")

    originals_df = (
        responses_df.join(
            revisits_df.select("record_id").distinct(), "record_id", "left_semi"
        )
        .select("record_id", F.col("page_id").alias("refers_to"), *content_columns)
        .dropDuplicates(["record_id"])
    )
    resolved_df = lookup(revisits_df, originals_df, ["record_id"], "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "record_id"
    )


def _record_id() -> Column:
    """Build a deterministic name-based UUID for the page so that task retries write the same record."""
    name_hash = F.md5(F.to_json(F.struct("key", "url")))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


@lru_cache(maxsize=1)
def _register_data_source(spark: SparkSession) -> None:
    spark.dataSource.register(WarcDataSource)
