"""Serialize flat arrays into a single compressed binary value for shuffling or storage."""

import struct

import numpy as np
import pyarrow as pa
import zstandard

_ARRAY_HEADER = "<cI"


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize and compress arrays, split into byte planes so that small values' unused high bytes compress well."""
    parts = []
    for values in arrays:
        planes = (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        )
        parts.append(
            struct.pack(_ARRAY_HEADER, values.dtype.char.encode(), len(values))
            + planes.tobytes()
        )
    # Flush the block after each array so that it is entropy-coded with its own statistics.
    stream = zstandard.ZstdCompressor().compressobj(size=sum(map(len, parts)))
    blocks = [
        stream.compress(part) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*blocks, stream.flush()])


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Decompress and deserialize the output of ``pack_arrays``."""
    data = zstandard.decompress(packed)
    offset = 0
    arrays = []
    while offset < len(data):
        type_code, count = struct.unpack_from(_ARRAY_HEADER, data, offset)
        dtype = np.dtype(type_code.decode())
        offset = offset + struct.calcsize(_ARRAY_HEADER)
        planes = np.frombuffer(data, np.uint8, count * dtype.itemsize, offset).reshape(
            dtype.itemsize, count
        )
        arrays.append(planes.T.copy().view(dtype).ravel())
        offset += planes.size
    return arrays


def unpack_column(column: pa.ChunkedArray) -> tuple[list[np.ndarray], np.ndarray]:
    """Unpack a column, returning its arrays concatenated by position and the length of each value's first array."""
    parts = [unpack_arrays(value.as_py()) for value in column]
    return [np.concatenate(arrays) for arrays in zip(*parts, strict=True)], np.array(
        [len(part[0]) for part in parts]
    )
