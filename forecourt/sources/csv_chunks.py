"""Split CSV files into chunks aligned to record boundaries.

A small file is one chunk. A large file is read by multiple tasks, which concatenate its lines into
chunks. Because quoted fields may contain line breaks, a chunk can start mid-record, depending on
all preceding content. Each chunk therefore computes its final quote state for both possible
initial states, and a window over one metadata row per chunk resolves the actual state. Only the
lines that complete a record from an earlier chunk are then shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt import settings
from forecourt.functions.csv_text import record_pattern, split_records
from forecourt.operators.frames import union_all
from forecourt.schemas import LOAD_ID
from forecourt.session import materialize, new_scratch_path
from forecourt.sources.files import FileInfo, copy_file, literal_path

MAX_SINGLE_CHUNK_BYTES = 16 * 2**20
_BYTE_ORDER_MARK = "\ufeff"


def read_chunks(
    spark: SparkSession, files: Sequence[FileInfo], line_break: str
) -> DataFrame:
    """Read chunks: ``load_id``, ``file_name``, ``is_first`` in file, line-terminated ``text``."""
    size_limit = min(MAX_SINGLE_CHUNK_BYTES, settings.max_partition_bytes(spark))

    def scan(paths: list[str], is_large: bool, load: Column) -> DataFrame:
        read = _read_large_files if is_large else _read_small_files
        return read(
            spark, list(map(literal_path, paths)), load.alias(LOAD_ID), line_break
        )

    scans, visible_files = [], {False: [], True: []}
    for file in files:
        if file.name.startswith((".", "_")):
            # Spark's readers skip hidden files, so read a copy under a visible name.
            copy_path = f"{new_scratch_path(spark, 'hidden')}/visible.csv"
            copy_file(spark, file.path, copy_path)
            scans.append(scan([copy_path], file.size > size_limit, F.lit(file.load_id)))
        else:
            visible_files[file.size > size_limit].append(file)
    scans += [
        scan([file.path for file in group], is_large, _resolve_load_id(group))
        for is_large, group in visible_files.items()
        if group
    ]
    encoded_name = F.replace(
        F.regexp_extract(LOAD_ID, "(.*)@", 1), F.lit("+"), F.lit("%2B")
    )
    return union_all(scans).withColumn("file_name", F.url_decode(encoded_name))


def _resolve_load_id(files: Sequence[FileInfo]) -> Column:
    """Derive each row's load ID from file metadata, failing if the file changed since listing."""
    load_id = F.expr(
        "concat(_metadata.file_name, '@', _metadata.file_size, '-',"
        " unix_millis(_metadata.file_modification_time))"
    )
    error = F.raise_error(F.concat(load_id, F.lit(" has changed since it was listed")))
    return F.when(load_id.isin(*[file.load_id for file in files]), load_id).otherwise(
        error
    )


def _read_small_files(
    spark: SparkSession, paths: list[str], load: Column, line_break: str
) -> DataFrame:
    value = F.col("value")
    text = F.when(
        value.startswith(_BYTE_ORDER_MARK), F.substr(value, F.lit(2))
    ).otherwise(value)
    text = F.concat(text, F.when(value.endswith(line_break), "").otherwise(line_break))
    files_df = spark.read.text(paths, wholetext=True)
    return files_df.select(load, F.lit(True).alias("is_first"), text.alias("text"))


def _read_large_files(
    spark: SparkSession, paths: list[str], load: Column, line_break: str
) -> DataFrame:
    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(batches):
            groups = pa.table(batch).group_by([LOAD_ID, "block"], use_threads=False)
            blocks = groups.aggregate([("line", "list")])
            texts = pc.binary_join(blocks["line_list"], pa.scalar(line_break.encode()))
            columns = [
                blocks[LOAD_ID],
                blocks["block"],
                pa.array([batch_id] * len(blocks)),
                texts,
            ]
            yield from pa.table(
                columns, [LOAD_ID, "block", "batch", "lines"]
            ).to_batches()

    text = F.col("text")
    resumed_text = F.concat(F.lit('"'), text)

    def ends_in_quotes(chunk_text: Column) -> Column:
        return (F.element_at(split_records(chunk_text, line_break), -1) == "").cast(
            "int"
        )

    first_record = F.regexp_extract(
        resumed_text, f"^{record_pattern(line_break)}{line_break}", 0
    )
    boundary_columns = {
        "open_if_fresh": ends_in_quotes(text),
        "open_if_resumed": ends_in_quotes(resumed_text),
        # Length of the prefix that completes a continued record, or -1 if it does not end here.
        "completing": F.length(first_record) - 1,
    }
    chunks_df = materialize(
        spark.read.text(paths, lineSep=line_break)
        .select(load, "_metadata.file_block_start", F.col("value").cast("binary"))
        .toDF(LOAD_ID, "block", "line")
        .mapInArrow(
            concat_lines, f"{LOAD_ID} string, block long, batch long, lines binary"
        )
        .select(
            LOAD_ID,
            F.struct("block", "batch").alias("chunk"),
            F.concat(
                F.make_valid_utf8(F.col("lines").cast("string")), F.lit(line_break)
            ),
        )
        .toDF(LOAD_ID, "chunk", "text")
        .withColumns(boundary_columns),
        "csv-chunks",
    )
    remaining_text = F.substr(text, F.coalesce("given", F.lit(0)) + 1)
    return chunks_df.join(
        _chunk_boundary_adjustments(chunks_df), [LOAD_ID, "chunk"], "left"
    ).select(
        LOAD_ID,
        F.coalesce("is_first", F.lit(False)).alias("is_first"),
        F.concat_ws("", remaining_text, "received").alias("text"),
    )


def _chunk_boundary_adjustments(chunks_df: DataFrame) -> DataFrame:
    """Compute the adjustments that align chunks to record boundaries.

    Return a row for each chunk that starts a file (``is_first``), has a prefix to remove
    (``given``, its length) or has text to append from later chunks (``received``).
    """
    chunk_window = Window.partitionBy(LOAD_ID).orderBy("chunk")
    if_fresh = F.col("open_if_fresh")
    if_resumed = F.col("open_if_resumed")
    # A chunk preserves the quote state, toggles it, or resets it to a fixed value.
    flip_count = F.sum((if_fresh > if_resumed).cast("int")).over(chunk_window)
    last_reset = F.last(
        F.when(if_fresh == if_resumed, if_fresh + F.col("flips")), True
    ).over(chunk_window)
    has_record_start = ~F.col("resumes") | (F.col("completing") >= 0)
    last_start = F.max(F.when(has_record_start, F.col("chunk")))
    file_window = Window.partitionBy(LOAD_ID)
    unclosed_at_eof = F.max_by("ends_open", "chunk").over(file_window)
    states_df = materialize(
        chunks_df.drop("text")
        .withColumn("flips", flip_count)
        .withColumn(
            "ends_open", (F.coalesce(last_reset, F.lit(0)) + F.col("flips")) % 2 == 1
        )
        .withColumn("resumes", F.lag("ends_open", 1, False).over(chunk_window))
        .withColumn("is_first", F.row_number().over(chunk_window) == 1)
        .withColumn(
            "owner",
            last_start.over(chunk_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "never_ends",
            unclosed_at_eof & (F.col("owner") == last_start.over(file_window)),
        )
        .filter("resumes OR is_first")
        .select(LOAD_ID, "chunk", "resumes", "is_first", "owner", "never_ends"),
        "csv-states",
    )
    prefix_length = F.when(F.col("completing") < 0, F.length("text")).otherwise(
        F.col("completing")
    )
    source_df = chunks_df.join(states_df, [LOAD_ID, "chunk"])
    source_df = source_df.withColumn("given", F.when(F.col("resumes"), prefix_length))
    fragment = F.struct("chunk", F.left("text", "given").alias("text"))
    target_df = (
        source_df.filter("resumes AND NOT never_ends")
        .groupBy(LOAD_ID, "owner")
        .agg(F.array_join(F.sort_array(F.collect_list(fragment))["text"], ""))
        .toDF(LOAD_ID, "chunk", "received")
    )
    source_df = source_df.select(LOAD_ID, "chunk", "is_first", "given")
    return materialize(
        source_df.join(target_df, [LOAD_ID, "chunk"], "full"), "csv-adjustments"
    )
