"""Compact binary encodings of integers and byte strings for bulk shuffle data."""

import numpy as np
import zstandard

from haulhouse.llm.ragged import lengths_to_offsets
from haulhouse.llm.texts import Texts

_ESCAPE = 255


def _compress_parts(*parts: np.ndarray | bytes) -> bytes:
    """Compress each part into a separate length-prefixed frame, so each gets its own entropy coding."""
    frames = (zstandard.compress(part, 1) if len(part) else b"" for part in parts)
    return b"".join(len(frame).to_bytes(4) + frame for frame in frames)


def _decompress_parts(packed: bytes) -> list[np.ndarray]:
    parts, remaining = [], memoryview(packed)
    while remaining:
        end = 4 + int.from_bytes(remaining[:4])
        parts.append(
            np.frombuffer(
                zstandard.decompress(remaining[4:end]) if end > 4 else b"", np.uint8
            )
        )
        remaining = remaining[end:]
    return parts


def _to_byte_planes(values: np.ndarray) -> list[np.ndarray]:
    """Encode one byte per value, followed by the byte planes of the escaped values, least significant first."""
    escaped = values[values >= _ESCAPE]
    shifts = range(0, int(escaped.max(initial=0)).bit_length(), 8)
    return [
        np.minimum(values, _ESCAPE).astype(np.uint8),
        *((escaped >> shift).astype(np.uint8) for shift in shifts),
    ]


def _from_byte_planes(clipped: np.ndarray, *planes: np.ndarray) -> np.ndarray:
    values = clipped.astype(np.int32)
    values[clipped == _ESCAPE] = sum(
        plane.astype(np.int32) << 8 * index for index, plane in enumerate(planes)
    )
    return values


def pack_integers(values: np.ndarray) -> bytes:
    """Compress integers in the range 0 to 2^31 - 1. Smaller values use less space."""
    return _compress_parts(*_to_byte_planes(values))


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack_integers``."""
    return _from_byte_planes(*_decompress_parts(packed))


def pack_texts(texts: Texts) -> bytes:
    """Compress byte strings."""
    return _compress_parts(texts.data, *_to_byte_planes(texts.lengths))


def unpack_texts(packed: bytes) -> Texts:
    """Decompress the output of ``pack_texts``."""
    data, *planes = _decompress_parts(packed)
    return Texts(data, lengths_to_offsets(_from_byte_planes(*planes)))
