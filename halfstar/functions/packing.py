"""Compact binary serialization of numeric arrays, for tasks that exchange large volumes of them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHAPE_HEADER_BYTES = 16


def factorize_ids(ids: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct ids (null last) and each input id's index into them."""
    distinct_ids = ids.unique().sort()
    return distinct_ids, pc.index_in(ids, distinct_ids).to_numpy()


def packed(numbers: np.ndarray) -> bytes:
    """Losslessly compress a matrix of 64-bit numbers. Byte shuffling improves the zstd ratio."""
    numbers = np.atleast_2d(numbers)
    byte_planes = (
        numbers.ravel().view(np.uint8).reshape(numbers.size, numbers.itemsize).T
    )
    return np.int64(numbers.shape).tobytes() + pa.compress(
        byte_planes.tobytes(), "zstd", asbytes=True
    )


def unpack_array(payload: pa.BinaryScalar, dtype: type = np.float64) -> np.ndarray:
    """Deserialize a matrix produced by ``packed``."""
    buffer = payload.as_buffer()
    numbers = np.empty(np.frombuffer(buffer[:SHAPE_HEADER_BYTES], np.int64), dtype)
    if numbers.size:
        decompressed = pa.decompress(
            buffer[SHAPE_HEADER_BYTES:], numbers.nbytes, "zstd"
        )
        byte_planes = np.frombuffer(decompressed, np.uint8).reshape(-1, numbers.size)
        numbers.view(np.uint8).reshape(numbers.size, -1)[:] = byte_planes.T
    return numbers
