"""Executor-side ZIP extraction: reads archives into batches of lines with bounded memory.

This module imports nothing from the package and is shipped with the job, so executors need only PyArrow.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs

CHARACTERS_PER_BATCH = 4 << 20
# Approximate compressed size of a split: the consecutive archive members that one task extracts.
BYTES_PER_PIECE = 32 << 20

# Exceptions raised by corrupt, encrypted or non-ZIP files.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

ENTRIES = pa.schema(
    {
        "archive": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified": pa.int64(),
    }
)
PIECES = pa.schema(
    {"archive": pa.string(), "first_member": pa.int32(), "members": pa.int32()}
)
LINES = pa.schema(
    [
        ("archive", pa.string()),
        ("member", pa.string()),
        ("line_no", pa.int64()),
        ("line_text", pa.string()),
        ("error", pa.string()),
    ]
)


class StorageError(Exception):
    """A storage read failed. This must fail the task so it is retried, rather than flag a valid archive as corrupt."""


class _RangeReader(io.RawIOBase):
    """Reads a file of any size by byte range. Only failed reads are storage errors; others indicate corruption."""

    def __init__(self, uri: str):
        filesystem, path = _resolve_filesystem(uri)
        self._file = filesystem.open_input_file(path)
        self._position = 0
        self._size = self._file.size()

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self._position, self._size)[whence]) < 0:
            raise OSError("The file is shorter than it claims")
        self._position = position
        return position

    def read(self, size: int = -1) -> bytes:
        remaining = max(0, self._size - self._position)
        try:
            data = (
                self._file.read_at(
                    remaining if size < 0 else min(size, remaining), self._position
                )
                if remaining
                else b""
            )
        except OSError as error:
            raise StorageError(error) from error
        self._position += len(data)
        return data

    def __exit__(self, *error) -> None:
        self._file.close()


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """List the entries of each directory. Files that Spark hides, such as ``_SUCCESS``, are skipped unless ZIPs."""
    for batch in batches:
        for uri in batch["archive"].to_pylist():
            filesystem, path = _resolve_filesystem(uri)
            entries = [
                (
                    f"{uri}/{quote(entry.base_name)}",
                    not entry.is_file,
                    entry.size,
                    entry.mtime_ns,
                )
                for entry in filesystem.get_file_info(pyarrow.fs.FileSelector(path))
                if not (
                    entry.is_file
                    and entry.base_name.startswith(("_", "."))
                    and entry.extension.lower() != "zip"
                )
            ]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(ENTRIES.names, row, strict=True)) for row in entries], ENTRIES
            )


def list_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each archive's members into splits, one per task. A corrupt archive also gets one, so it is reported."""
    for batch in batches:
        splits = []
        for uri in batch["archive"].to_pylist():
            with _RangeReader(uri) as file:
                try:
                    sizes = [
                        member.compress_size
                        for member in zipfile.ZipFile(file).infolist()
                    ]
                except DAMAGE:
                    sizes = [0]
            for _, group in groupby(
                enumerate(accumulate(sizes)),
                key=lambda item: item[1] // BYTES_PER_PIECE,
            ):
                indices = [index for index, _ in group]
                splits.append(
                    {
                        "archive": uri,
                        "first_member": indices[0],
                        "members": len(indices),
                    }
                )
        yield pa.RecordBatch.from_pylist(splits, PIECES)


def _read_member_lines(
    uri: str, archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[pa.RecordBatch]:
    with archive.open(member) as file:
        if not member.filename.lower().endswith(".csv"):
            # Non-CSV members yield no lines, but are read to the end to verify their checksum.
            while file.read(CHARACTERS_PER_BATCH):
                pass
            return
        reader = io.TextIOWrapper(
            file, encoding="utf-8", errors="replace", newline="\n"
        )
        line_no = 1
        while lines := reader.readlines(CHARACTERS_PER_BATCH):
            num_lines = len(lines)
            source_cols = [
                pa.repeat(uri, num_lines),
                pa.repeat(member.filename, num_lines),
                range(line_no, line_no + num_lines),
            ]
            stripped_lines = [
                line.removesuffix("\n").removesuffix("\r") for line in lines
            ]
            yield pa.record_batch(
                [*source_cols, stripped_lines, pa.nulls(num_lines, pa.string())],
                schema=LINES,
            )
            line_no += num_lines


def read_archive_lines(
    uri: str, file: BinaryIO, members: slice = slice(None)
) -> Iterator[pa.RecordBatch]:
    """Yield the CSV lines of the selected members of an open archive. On corruption, yield a row with ``error``."""
    try:
        archive = zipfile.ZipFile(file)
        for member in archive.infolist()[members]:
            yield from _read_member_lines(uri, archive, member)
    except DAMAGE as error:
        yield pa.RecordBatch.from_pylist(
            [{"archive": uri, "error": f"{type(error).__name__}: {error}"}], LINES
        )


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, first_member, member_count in zip(
            *batch.to_pydict().values(), strict=True
        ):
            with _RangeReader(uri) as file:
                yield from read_archive_lines(
                    uri, file, slice(first_member, first_member + member_count)
                )
