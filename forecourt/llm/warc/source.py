"""The ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Files are opened through PyArrow, so a path may be local or on HDFS, S3 or GCS.
"""

from __future__ import annotations

import io
import json
import operator
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as ds

from forecourt.llm.warc.records import (
    RECORD_END,
    WarcError,
    encode_record,
    scan_records,
    split_http,
)

# Headers exposed as top-level columns. All others go in the ``headers`` map.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_RESERVED_HEADERS = {"content-length", *map(str.lower, HEADER_COLUMNS.values())}
SCHEMA = ", ".join(f"{name} string" for name in HEADER_COLUMNS) + (
    ", content_length long, headers map<string, string>, file string, offset long,"
    " http_head string, payload binary"
)
_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(HEADER_COLUMNS, pa.string())
    | {"content_length": pa.int64(), "headers": pa.map_(pa.string(), pa.string())}
    | {
        "file": pa.string(),
        "offset": pa.int64(),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)

ARCHIVE_SUFFIXES = (".warc", ".warc.gz", ".wet", ".wet.gz", ".wat", ".wat.gz")
# Suffix of an archive's sidecar index, which lists byte offsets at which records start.
SPLITS_SUFFIX = ".splits"
_IN_PROGRESS_SUFFIX = ".open"
_BATCH_BYTES = 4 * 2**20
_OPEN_COST_BYTES = 2**18

_COMPARISONS: dict[type, Callable] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}
_OTHER_FILTERS = (ds.In, ds.EqualNullSafe, ds.IsNull, ds.IsNotNull)


class WarcDataSource(ds.DataSource):
    """Spark data source for WARC archives, with one row per record.

    The reader takes a file or a directory, with the options ``partitionBytes`` and ``payloads``.
    If ``payloads`` is false, record blocks are not decoded. ``headerColumns``, a JSON object
    mapping column names to header names, adds string columns. Spark does not push down filters on
    map entries, so use this option to enable filter pushdown on any other header.

    The writer appends new files to a directory, with the options ``compress``, ``fileBytes`` and
    ``splitBytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            [SCHEMA, *(f"`{column}` string" for column in self._added_columns())]
        )

    def reader(self, schema) -> WarcReader:
        return WarcReader(
            self.options["path"],
            schema.names,
            int(self.options.get("partitionBytes", 128 * 2**20)),
            self.options.get("payloads", "true").lower() == "true",
            HEADER_COLUMNS | self._added_columns(),
        )

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append to a new folder instead"
            )
        return WarcWriter(
            self.options["path"],
            self.options.get("compress", "true").lower() == "true",
            int(self.options.get("fileBytes", 2**30)),
            int(self.options.get("splitBytes", 2**20)),
        )

    def _added_columns(self) -> dict[str, str]:
        extra_columns = json.loads(self.options.get("headerColumns", "{}"))
        for column in extra_columns:
            if not column.isidentifier() or column.lower() in _ARROW_SCHEMA.names:
                raise ValueError(f"{column!r} cannot name a further column")
        return extra_columns


class FileSplit(NamedTuple):
    """A byte range of a file, covering the records that start within it."""

    file: str
    start: int
    end: int


class WarcReader(ds.DataSourceReader):
    def __init__(
        self,
        path: str,
        columns: Sequence[str],
        partition_bytes: int,
        payloads: bool,
        header_columns: Mapping[str, str] = HEADER_COLUMNS,
    ):
        self._path = path
        self._columns = list(columns)
        self._partition_bytes = partition_bytes
        self._payloads = payloads and not {"payload", "http_head"}.isdisjoint(columns)
        self._headers = {
            column: name.lower() for column, name in header_columns.items()
        }
        self._filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        """Push down supported filters on header columns and return the rest to Spark."""
        filterable_columns = {*self._headers, "content_length"}
        self._filters = [
            f for f in filters if _is_supported_filter(f, filterable_columns)
        ]
        return [f for f in filters if not _is_supported_filter(f, filterable_columns)]

    def partitions(self) -> list[ds.InputPartition]:
        """Split large files at their indexed offsets and pack small ones into shared partitions."""
        filesystem, root = _resolve_file_system(self._path)
        groups, group_bytes = [[]], 0
        for split in self._stretches(filesystem, root):
            cost = max(split.end - split.start, _OPEN_COST_BYTES)
            if group_bytes and group_bytes + cost > self._partition_bytes:
                groups.append([])
                group_bytes = 0
            groups[-1].append(split)
            group_bytes += cost
        return [
            ds.InputPartition([tuple(split) for split in group]) for group in groups
        ]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = _resolve_file_system(self._path)
        schema = pa.schema(
            (
                pa.field(name, pa.string())
                if name in self._headers
                else _ARROW_SCHEMA.field(name)
            )
            for name in self._columns
        )
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, FileSplit(*s)) for s in partition.value
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b"")) + 2**10
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _stretches(self, filesystem: fs.FileSystem, root: str) -> Iterator[FileSplit]:
        if filesystem.get_file_info(root).is_file:
            file_infos = filesystem.get_file_info([root, root + SPLITS_SUFFIX])
        else:
            file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        file_sizes = {info.path: info.size for info in file_infos if info.is_file}
        for file, size in sorted(file_sizes.items()):
            if file != root and not file.endswith(ARCHIVE_SUFFIXES):
                continue
            # A payload can contain bytes that look like a record, so only split at indexed offsets.
            split_offsets = [0]
            if size > self._partition_bytes and file + SPLITS_SUFFIX in file_sizes:
                with filesystem.open_input_file(file + SPLITS_SUFFIX) as index_file:
                    for offset in map(int, index_file.read().split()):
                        if offset - split_offsets[-1] >= self._partition_bytes:
                            split_offsets.append(offset)
            yield from (
                FileSplit(file, start, end)
                for start, end in pairwise([*split_offsets, size])
            )

    def _rows(self, filesystem: fs.FileSystem, split: FileSplit) -> Iterator[dict]:
        with io.BufferedReader(filesystem.open_input_file(split.file), 2**20) as file:
            try:
                for record in scan_records(file, split.start, split.end):
                    headers = record.headers
                    row = {
                        column: headers.get(name)
                        for column, name in self._headers.items()
                    }
                    row["content_length"] = int(headers["content-length"])
                    if not all(
                        _evaluate_filter(condition, row) for condition in self._filters
                    ):
                        continue
                    if self._payloads and _is_http(row["content_type"]):
                        row["http_head"], row["payload"] = split_http(
                            record.read_block()
                        )
                    elif self._payloads:
                        row["payload"] = record.read_block()
                    extra_headers = {
                        k: v for k, v in headers.items() if k not in _RESERVED_HEADERS
                    }
                    yield row | {
                        "headers": extra_headers,
                        "file": split.file,
                        "offset": record.offset,
                    }
            except WarcError as error:
                raise WarcError(f"{split.file}: {error}") from error


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    files: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes separate files for each task attempt. Readers ignore them until the job commits."""

    def __init__(self, path: str, compress: bool, file_bytes: int, split_bytes: int):
        self._path, self._compress = path, compress
        self._file_bytes = file_bytes
        self._split_bytes = split_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = _resolve_file_system(self._path)
        filesystem.create_dir(root)
        chunks = (
            batch.slice(i, 256) for batch in iterator for i in range(0, len(batch), 256)
        )
        records = (self._encode(row) for chunk in chunks for row in chunk.to_pylist())
        files = []
        for first_record in records:
            file = f"{root}/{uuid.uuid4().hex}.warc{'.gz' if self._compress else ''}"
            self._fill(filesystem, file, chain([first_record], records))
            files += [file + SPLITS_SUFFIX, file]
        return _WarcCommitMessage(files)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, root = _resolve_file_system(self._path)
        filesystem.create_dir(root)
        for file in chain.from_iterable(message.files for message in messages):
            filesystem.move(file + _IN_PROGRESS_SUFFIX, file)

    def _fill(
        self, filesystem: fs.FileSystem, file: str, records: Iterator[bytes]
    ) -> None:
        split_offsets, bytes_written = [0], 0
        with filesystem.open_output_stream(
            file + _IN_PROGRESS_SUFFIX, buffer_size=2**20
        ) as archive:
            for record in records:
                if bytes_written - split_offsets[-1] >= self._split_bytes:
                    split_offsets.append(bytes_written)
                bytes_written += archive.write(record)
                if bytes_written >= self._file_bytes:
                    break
        with filesystem.open_output_stream(
            file + SPLITS_SUFFIX + _IN_PROGRESS_SUFFIX
        ) as index_file:
            index_file.write(
                "".join(f"{offset}\n" for offset in split_offsets).encode()
            )

    def _encode(self, row: dict) -> bytes:
        column_headers = {
            name: row.get(column) for column, name in HEADER_COLUMNS.items()
        }
        if missing := [
            n
            for n in ("WARC-Type", "WARC-Record-ID", "WARC-Date")
            if column_headers[n] is None
        ]:
            raise WarcError(f"A record needs {' and '.join(missing)}")
        extra_headers = {
            k: v
            for k, v in row.get("headers") or ()
            if k.lower() not in _RESERVED_HEADERS
        }
        headers = {
            k: v for k, v in (column_headers | extra_headers).items() if v is not None
        }
        http_head = row.get("http_head")
        http_prefix = (
            b"" if http_head is None else http_head.encode("latin-1") + RECORD_END
        )
        return encode_record(
            headers, http_prefix + (row.get("payload") or b""), self._compress
        )


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to a PyArrow file system and a path within it."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path).rstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path).rstrip("/"))


def _is_http(content_type: str | None) -> bool:
    return (content_type or "").lower().startswith("application/http")


def _is_supported_filter(condition: ds.Filter, columns: set[str]) -> bool:
    if isinstance(condition, ds.Not):
        return _is_supported_filter(condition.child, columns)
    is_supported_type = isinstance(condition, (*_COMPARISONS, *_OTHER_FILTERS))
    return is_supported_type and condition.attribute[0] in columns


def _evaluate_filter(condition: ds.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning ``None`` for unknown."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(condition, ds.IsNull)
    if isinstance(condition, ds.EqualNullSafe):
        return value == condition.value
    if value is None or condition.value is None:
        return None
    if isinstance(condition, ds.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
