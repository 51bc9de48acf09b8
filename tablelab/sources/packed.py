"""Fixed-width binary records (e.g. big-endian int32 edge pairs) read in parallel.

Files are listed without reading them and split into record-aligned byte ranges, one per task, which
decodes its range with NumPy into an Arrow batch.  A file whose length is not a whole number of
records fails the job before any data is read.

``PackedRecords`` is a data source, so that SQL reads such files too:

    spark.dataSource.register(PackedRecords)
    spark.sql("CREATE TEMPORARY VIEW edges USING packed_records OPTIONS (path '...', fields 'src,dst')")
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

_SPARK_TYPES = {"i4": "bigint", "i8": "bigint", "f4": "float", "f8": "double"}
_ARROW_TYPES = {"i4": pa.int64(), "i8": pa.int64(), "f4": pa.float32(), "f8": pa.float64()}


def filesystem_path(uri: str):
    """The pyarrow file system and path behind a file URI as Spark lists it."""
    from urllib.parse import unquote, urlparse

    from pyarrow import fs
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parsed.path)
    return fs.FileSystem.from_uri(uri)


@dataclass
class ByteRange(InputPartition):
    """Whole records of one file."""

    path: str
    offset: int
    size: int


class PackedRecords(DataSource):
    """Packed binary records as the data source ``packed_records``.

    Options: ``path`` of a file or folder; ``fields`` and ``kinds``, separated by commas (a kind is i4, i8, f4 or f8, by
    default i4); ``byteorder``, ``>`` by default; ``chunk_records`` per task.
    """

    @classmethod
    def name(cls) -> str:
        return "packed_records"

    def _record(self) -> list[tuple[str, str]]:
        fields = [f.strip() for f in self.options["fields"].split(",")]
        kinds = [k.strip() for k in self.options.get("kinds", ",".join(["i4"] * len(fields))).split(",")]
        return list(zip(fields, kinds, strict=True))

    def schema(self) -> str:
        return ", ".join(f"`{f}` {_SPARK_TYPES[k]}" for f, k in self._record())

    def reader(self, schema) -> PackedReader:
        return PackedReader(self.options["path"], self._record(), self.options.get("byteorder", ">"),
                            int(self.options.get("chunk_records", 1 << 20)))


class PackedReader(DataSourceReader):
    """Plans ranges of whole records and decodes them."""

    def __init__(self, path: str, record: list[tuple[str, str]], byteorder: str, chunk_records: int):
        self.path, self.record, self.chunk_records = path, record, chunk_records
        self.dtype = np.dtype([(f, byteorder + k) for f, k in record])

    def partitions(self) -> list[ByteRange]:
        from pyarrow import fs
        filesystem, path = filesystem_path(self.path)
        found = filesystem.get_file_info(path)
        files = [found] if found.is_file else filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        size, ranges = self.dtype.itemsize, []
        for file in files:
            if file.is_file and not file.base_name.startswith(("_", ".")):
                if file.size % size:
                    raise ValueError(f"{file.path} holds a partial record: {file.size} bytes is not a multiple of {size}")
                step = size * self.chunk_records
                ranges += [ByteRange(file.path, at, min(step, file.size - at)) for at in range(0, file.size, step)]
        # An empty folder still needs a task.
        return ranges or [ByteRange(path, 0, 0)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        if partition.size:
            filesystem, _ = filesystem_path(self.path)
            with filesystem.open_input_file(partition.path) as file:
                records = np.frombuffer(file.read_at(partition.size, partition.offset), dtype=self.dtype)
            arrays = [pa.array(records[f].astype(_ARROW_TYPES[k].to_pandas_dtype()), type=_ARROW_TYPES[k]) for f, k in self.record]
            yield pa.RecordBatch.from_arrays(arrays, names=[f for f, _ in self.record])


def read_packed_records(spark: SparkSession, path: str, fields: Sequence[str], byteorder: str = ">",
                        kinds: Sequence[str] | None = None, chunk_records: int = 1 << 20) -> DataFrame:
    """Decode files of packed records under ``path`` into rows.

    ``fields`` names the record's fields in order; ``kinds`` gives each one's NumPy kind
    ('i4' int32 by default, 'i8', 'f4', 'f8'); ``byteorder`` is '>' (big-endian) or '<'.
    int32 fields come back as bigint.  Row order is not meaningful.
    """
    kinds = list(kinds or ["i4"] * len(fields))
    # Partial records fail here already, not only when rows are read.
    PackedReader(path, list(zip(fields, kinds, strict=True)), byteorder, chunk_records).partitions()
    spark.dataSource.register(PackedRecords)
    return (spark.read.format("packed_records").option("fields", ",".join(fields))
            .option("kinds", ",".join(kinds)).option("byteorder", byteorder)
            .option("chunk_records", chunk_records).load(path))
