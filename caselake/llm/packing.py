"""Serialize integer columns into compact binary packets, so a shuffle moves packets instead of billions of rows."""

import numpy as np
import zstandard


def pack_columns(*columns: np.ndarray) -> bytes:
    """Split each column into byte planes, omit the all-zero high planes, and compress the result with Zstandard."""
    header, planes = [len(columns)], []
    for column in columns:
        values = np.ascontiguousarray(column, "<i8")
        width = (int(values.view("<u8").max(initial=0)).bit_length() + 7) // 8
        header += [len(values), width]
        planes.append(values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes())
    return zstandard.compress(b"".join([np.array(header, "<i8").tobytes(), *planes]), 1)


def unpack(packet: bytes) -> list[np.ndarray]:
    data = zstandard.decompress(packet)
    n_columns = int.from_bytes(data[:8], "little")
    columns, offset = [], 8 + 16 * n_columns
    for length, width in (
        np.frombuffer(data, "<i8", 2 * n_columns, 8).reshape(-1, 2).tolist()
    ):
        values = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            values[:, plane] = np.frombuffer(
                data, np.uint8, length, offset + plane * length
            )
        columns.append(values.view("<i8").ravel())
        offset += length * width
    return columns


def concat_columns(chunks: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Concatenate chunks that have the same columns, column by column."""
    return [np.concatenate(arrays) for arrays in zip(*chunks, strict=True)]
