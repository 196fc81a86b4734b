"""A Spark data source for dBase and Visual FoxPro tables.

Records are fixed-length, so large files are split across tasks. Each task reads the records that start in its byte
range and decodes them column by column. Small files are packed into shared partitions. The layout and code page come
from each file's header. Deleted records are skipped, and memo fields are not read.

Paths are resolved the same way as in Spark. Files are opened through Arrow, which reads object store credentials
from the environment.
"""

from __future__ import annotations

import json
import os
import struct
import sys
from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tillmart.errors import ConfigurationError
from tillmart.files import Location

SPLIT_BYTES = 64 << 20
BATCH_BYTES = 4 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 1 << 20

# Maps Hadoop URI schemes to Arrow's, for the file systems that Arrow supports.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"} | {
    s: s for s in ("file", "hdfs", "viewfs", "s3", "gs", "abfs", "abfss")
}

# Maps DBF code page marks to single-byte encodings. 0 means the file has no mark.
CODE_PAGES = {
    0x00: "cp1252",
    0x01: "cp437",
    0x02: "cp850",
    0x03: "cp1252",
    0x57: "cp1252",
    0x58: "cp1252",
    0x59: "cp1252",
    0x64: "cp852",
    0x65: "cp866",
    0xC8: "cp1250",
    0xC9: "cp1251",
    0xCA: "cp1254",
    0xCB: "cp1253",
}

# A header consists of a preamble and one descriptor per field, each a 32-byte block.
_HEADER_BLOCK_BYTES = 32
_PREAMBLE_FORMAT = "<4xIHH17xB2x"
_DESCRIPTOR_FORMAT = "<11sc4xBB14x"
_DESCRIPTOR_TERMINATOR = 0x0D
_SYSTEM_FIELD_TYPE = "0"
_UNIX_EPOCH_JULIAN_DAY = 2_440_588


class DbfError(ValueError):
    """A dBase file is corrupt or incompatible with the declared schema. The message includes the file path."""


class DbfField(NamedTuple):
    kind: str
    offset: int
    width: int
    decimals: int

    def arrow_type(self) -> pa.DataType | None:
        """Return the field's Arrow type, or None if its DBF type is unsupported."""
        if self.kind == "N":
            return pa.decimal128(min(self.width, 38), self.decimals)
        return {
            "C": pa.string(),
            "L": pa.bool_(),
            "D": pa.date32(),
            "T": pa.timestamp("us"),
            "I": pa.int32(),
            "F": pa.float64(),
            "B": pa.float64() if self.width == 8 else None,
            "Y": pa.decimal128(19, 4),
            _SYSTEM_FIELD_TYPE: pa.binary(),
        }.get(self.kind)

    def fits(self, target_type: pa.DataType) -> bool:
        """Return whether the values can be cast to ``target_type`` without changing their meaning."""
        source_type = self.arrow_type()
        if self.kind in "NIY":
            scale = getattr(source_type, "scale", 0)
            is_exact = pa.types.is_decimal(target_type) or pa.types.is_integer(
                target_type
            )
            return target_type == pa.float64() or (
                is_exact and scale <= getattr(target_type, "scale", 0)
            )
        return target_type == source_type or (
            self.kind == "D" and target_type == pa.timestamp("us")
        )


class DbfHeader(NamedTuple):
    records: int
    first_record: int
    record_bytes: int
    code_page: int
    fields: dict[str, DbfField]

    def records_before(self, offset: int) -> int:
        """Return the number of records that start before the given byte offset."""
        return min(
            self.records, max(0, -((self.first_record - offset) // self.record_bytes))
        )

    def position_of(self, record_index: int) -> int:
        return self.first_record + record_index * self.record_bytes


def read_dbf(
    spark: SparkSession,
    path: str | os.PathLike,
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Read a ``.dbf`` file, or a directory of them recursively. See ``DbfSource`` for the options."""
    # Pickle this module by value so it doesn't need to be installed on the executors.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(DbfSource)
    options.setdefault("tasks", spark.sparkContext.defaultParallelism)
    return spark.read.load(
        to_arrow_uri(spark, path), format=DbfSource.name(), schema=schema, **options
    )


def read_appended_records(
    spark: SparkSession,
    path: str | os.PathLike,
    schema: StructType,
    checkpoint: Mapping[str, dict],
) -> tuple[DataFrame, dict[str, dict]]:
    """Return the records appended since ``checkpoint``, and the new checkpoint to save once they are written.

    A record is read only once it is fully written and included in the header's count. Until then it is deferred to a
    later call, as is a new file with an incomplete header. A deleted file keeps its checkpoint entry. A file that has
    shrunk or changed its layout raises ``DbfError``.
    """
    uri = to_arrow_uri(spark, path)
    new_checkpoint = dict(checkpoint)
    ranges = []
    filesystem, files = _find_files(uri)

    def read_header_if_ready(name: str) -> DbfHeader | None:
        with filesystem.open_input_file(name) as file:
            is_incomplete = (
                file.size() < _HEADER_BLOCK_BYTES
                or file.size()
                < struct.unpack(_PREAMBLE_FORMAT, file.read(_HEADER_BLOCK_BYTES))[1]
            )
            file.seek(0)
            return (
                None
                if is_incomplete and name not in checkpoint
                else _read_header(file, name, growing=True)
            )

    names = [file.path for file in files]
    with ThreadPoolExecutor() as pool:
        headers = {
            name: header
            for name, header in zip(names, pool.map(read_header_if_ready, names))
            if header
        }
    for name, header in headers.items():
        layout = json.dumps([header.first_record, header.code_page, header.fields])
        previous = checkpoint.get(name, {"records": 0, "layout": layout})
        if layout != previous["layout"]:
            raise DbfError(f"{name} has changed its layout since it was last read")
        if header.records < previous["records"]:
            raise DbfError(
                f"{name} has shrunk from {previous['records']} records to {header.records}"
            )
        if header.records > previous["records"]:
            ranges.append(
                (
                    name,
                    header.position_of(previous["records"]),
                    header.position_of(header.records),
                )
            )
            new_checkpoint[name] = {"records": header.records, "layout": layout}
    return read_dbf(spark, path, schema, ranges=json.dumps(ranges)), new_checkpoint


def to_arrow_uri(spark: SparkSession, path: str | os.PathLike) -> str:
    """Convert a Spark path to the equivalent Arrow URI."""
    path = os.fspath(path)
    scheme, _, rest = (
        path if ":/" in path else Location(spark, path).qualified()
    ).partition(":")
    if scheme not in _ARROW_SCHEMES:
        raise ConfigurationError(
            f"dBase files can't be read from {scheme}:, only from {', '.join(_ARROW_SCHEMES)}"
        )
    return f"{_ARROW_SCHEMES[scheme]}:{quote(rest, safe='/:@')}"


class DbfSource(DataSource):
    """Data source for the ``dbf`` format.

    Declared columns are matched to fields by name, case-insensitively. Without a declared schema, it is inferred from
    the first file, with lowercase names and without the ``_NullFlags`` system field. Options: ``encoding``
    overrides the header's code page, and ``split_bytes`` is the maximum number of bytes per partition. ``tasks`` is
    the target parallelism when packing small files. ``ranges``, a JSON list of ``[path, start byte, end byte]``,
    limits the read to records that start in those ranges, in files that may still be growing.
    """

    @classmethod
    def name(cls) -> str:
        return "dbf"

    def schema(self) -> StructType:
        filesystem, files = _find_files(self.options["path"])
        if not files:
            raise DbfError(
                f"{self.options['path']} holds no dBase file to take a schema from"
            )
        with filesystem.open_input_file(files[0].path) as file:
            fields = _read_header(file, files[0].path).fields
        types = {
            name: field.arrow_type()
            for name, field in fields.items()
            if field.kind != _SYSTEM_FIELD_TYPE
        }
        return from_arrow_schema(
            pa.schema({n: t for n, t in types.items() if t}), prefer_timestamp_ntz=True
        )

    def reader(self, schema: StructType) -> DbfReader:
        split_bytes = int(self.options.get("split_bytes", SPLIT_BYTES))
        encoding = self.options.get("encoding")
        ranges = json.loads(self.options.get("ranges", "null"))
        tasks = int(self.options.get("tasks", 1))
        return DbfReader(
            self.options["path"],
            to_arrow_schema(schema),
            encoding,
            split_bytes,
            tasks,
            ranges,
        )


class DbfReader(DataSourceReader):
    def __init__(
        self,
        uri: str,
        schema: pa.Schema,
        encoding: str | None,
        split_bytes: int,
        tasks: int,
        ranges: list | None,
    ) -> None:
        self.uri = uri
        self.schema = schema
        self.encoding = encoding
        self.split_bytes = split_bytes
        self.tasks = tasks
        self.ranges = ranges

    def partitions(self) -> list[InputPartition]:
        ranges, partition_splits, remaining_bytes = self.ranges, [], 0
        if ranges is None:
            # Include zero-byte files so they are reported as truncated.
            ranges = [
                (file.path, 0, file.size or 1) for file in _find_files(self.uri)[1]
            ]
        bytes_per_task = (
            sum(last - first + _FILE_OPEN_COST_BYTES for _, first, last in ranges)
            / self.tasks
        )
        for path, first, last in ranges:
            for start in range(first, last, self.split_bytes):
                end = min(start + self.split_bytes, last)
                if end - start > remaining_bytes:
                    partition_splits.append([])
                    remaining_bytes = min(self.split_bytes, bytes_per_task)
                partition_splits[-1].append((path, start, end))
                remaining_bytes -= end - start + _FILE_OPEN_COST_BYTES
        return [InputPartition(splits) for splits in partition_splits]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(self.uri)
        for path, start, end in partition.value if partition else []:
            with filesystem.open_input_file(path) as file:
                yield from self._records(file, path, start, end)

    def _records(
        self, file: pa.NativeFile, path: str, start: int, end: int
    ) -> Iterator[pa.RecordBatch]:
        header = _read_header(file, path, growing=self.ranges is not None)
        fields = [_resolve_field(header, column, path) for column in self.schema]
        encoding = self.encoding or CODE_PAGES.get(header.code_page)
        if encoding is None:
            raise DbfError(
                f"{path} has the unknown code page mark {header.code_page:#04x}; name its encoding"
            )

        start_record = header.records_before(start)
        end_record = header.records_before(end)
        batch_size = BATCH_BYTES // header.record_bytes
        file.seek(header.position_of(start_record))
        for batch_start in range(start_record, end_record, batch_size):
            block = file.read(
                min(batch_size, end_record - batch_start) * header.record_bytes
            )
            records = np.frombuffer(block, np.uint8).reshape(-1, header.record_bytes)
            yield self._batch(
                records[records[:, 0] != ord("*")], fields, encoding, path
            )

    def _batch(
        self, records: np.ndarray, fields: list[DbfField], encoding: str, path: str
    ) -> pa.RecordBatch:
        columns = []
        for field, column in zip(fields, self.schema):
            raw_values = np.ascontiguousarray(
                records[:, field.offset : field.offset + field.width]
            )
            try:
                columns.append(
                    _decode_field(raw_values, field, encoding).cast(column.type)
                )
            except pa.ArrowInvalid as error:
                raise DbfError(
                    f"{path} has an unreadable value in {column.name.upper()}: {error}"
                ) from None
        return pa.record_batch(columns, schema=self.schema)


def _find_files(uri: str) -> tuple[fs.FileSystem, list[fs.FileInfo]]:
    filesystem, path = fs.FileSystem.from_uri(uri)
    file_info = filesystem.get_file_info(path)
    if file_info.is_file:
        return filesystem, [file_info]
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    files = [
        file for file in entries if file.is_file and file.extension.lower() == "dbf"
    ]
    return filesystem, sorted(files, key=lambda file: file.path)


def _read_header(file: pa.NativeFile, path: str, growing: bool = False) -> DbfHeader:
    if file.size() < _HEADER_BLOCK_BYTES:
        raise DbfError(f"{path} is truncated: it ends inside the header")
    record_count, header_bytes, record_bytes, code_page = struct.unpack(
        _PREAMBLE_FORMAT, file.read(_HEADER_BLOCK_BYTES)
    )
    if growing and record_bytes:
        record_count = min(
            record_count, max(0, file.size() - header_bytes) // record_bytes
        )
    min_size = header_bytes + record_count * record_bytes
    if file.size() < min_size:
        raise DbfError(
            f"{path} is truncated: {record_count} records need {min_size} bytes, and it has {file.size()}"
        )

    descriptors = file.read(max(0, header_bytes - _HEADER_BLOCK_BYTES))
    fields, offset = {}, 1
    for start in range(
        0, len(descriptors) - _HEADER_BLOCK_BYTES + 1, _HEADER_BLOCK_BYTES
    ):
        if descriptors[start] == _DESCRIPTOR_TERMINATOR:
            break
        name, kind, width, decimals = struct.unpack_from(
            _DESCRIPTOR_FORMAT, descriptors, start
        )
        if kind == b"C":
            # Character fields wider than 255 store the high byte of their width in the decimal count.
            width, decimals = width + 256 * decimals, 0
        fields[name.partition(b"\0")[0].decode("latin-1").lower()] = DbfField(
            chr(kind[0]), offset, width, decimals
        )
        offset += width
    if offset != record_bytes:
        raise DbfError(
            f"{path} has a damaged header: its fields fill {offset} bytes of {record_bytes} per record"
        )
    return DbfHeader(record_count, header_bytes, record_bytes, code_page, fields)


def _resolve_field(header: DbfHeader, column: pa.Field, path: str) -> DbfField:
    field = header.fields.get(column.name.lower())
    if field is None:
        raise DbfError(f"{path} lacks the field {column.name.upper()}")
    if not field.fits(column.type):
        actual_type = f"{field.kind}({field.width},{field.decimals})"
        raise DbfError(
            f"{path} holds {column.name.upper()} as {actual_type}, which doesn't fit {column.type}"
        )
    return field


def _decode_field(raw_values: np.ndarray, field: DbfField, encoding: str) -> pa.Array:
    """Decode one field for a batch of records. Numbers stored as text stay strings for the caller to cast."""
    if field.kind in "IB":
        return pa.array(raw_values.view("<i4" if field.kind == "I" else "<f8").ravel())
    if field.kind == "Y":
        return (
            pa.array(raw_values.view("<i8").ravel())
            .cast(pa.decimal128(19, 0))
            .view(field.arrow_type())
        )
    if field.kind == "T":
        days, milliseconds = raw_values.view("<i4").astype(np.int64).T
        is_null = (days == 0) | (raw_values == ord(" ")).all(axis=1)
        return pa.array(
            (days - _UNIX_EPOCH_JULIAN_DAY) * 86_400_000 + milliseconds,
            pa.timestamp("ms"),
            mask=is_null,
        )
    if field.kind == _SYSTEM_FIELD_TYPE:
        return pa.Array.from_buffers(
            pa.binary(field.width),
            len(raw_values),
            [None, pa.py_buffer(raw_values.tobytes())],
        )

    text = _decode_text(raw_values, encoding)
    if field.kind == "C":
        return pc.ascii_rtrim(text, " ")
    if field.kind == "L":
        return pc.less(pc.index_in(text, pa.array(list("TtYyFfNn"))), 4)
    # Asterisks mark a number that overflowed its field width.
    text = pc.ascii_trim(text, " \0*")
    if field.kind == "D":
        iso_dates = pc.replace_substring_regex(
            _null_if(text, ["", "00000000"]), r"^(\d{4})(\d\d)", r"\1-\2-"
        )
        return iso_dates.cast(pa.date32())
    return pc.replace_substring(_null_if(text, ["", "."]), ",", ".")


def _decode_text(raw_values: np.ndarray, encoding: str) -> pa.Array:
    utf8_lengths = np.array(
        [
            len(bytes([byte]).decode(encoding, "replace").encode())
            for byte in range(256)
        ],
        np.uint8,
    )
    offsets = np.concatenate(
        [[0], utf8_lengths[raw_values].sum(axis=1).cumsum()]
    ).astype(np.int32)
    content = raw_values.tobytes().decode(encoding, "replace").encode()
    return pa.StringArray.from_buffers(
        len(raw_values), pa.py_buffer(offsets), pa.py_buffer(content)
    )


def _null_if(text: pa.Array, null_values: list[str]) -> pa.Array:
    return pc.if_else(pc.is_in(text, pa.array(null_values)), None, text)
