"""Binary format for token records. All numbers are little-endian.

    record:  payload length (8 bytes) | length checksum (4) | payload | payload checksum (4)
    payload: doc_id (8 bytes) | bytes per id (1) | ids

Checksums are masked (rotated and offset) CRC-32 values. The CRC of data followed by its own unmasked CRC is
constant, so without masking, any checksum computed over whole records would be ineffective.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

LENGTH_BYTES, CHECKSUM_BYTES = 8, 4
HEADER_BYTES = LENGTH_BYTES + CHECKSUM_BYTES
PAYLOAD_HEADER_FORMAT = "<qB"
# Standard rotation and offset for masked CRCs in record and log formats.
MASK_ROTATION, MASK_OFFSET = 15, 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a record is truncated, fails a checksum, or does not match its index entry."""


def _append_checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    masked = (
        (crc >> MASK_ROTATION | crc << (32 - MASK_ROTATION)) + MASK_OFFSET
    ) & 0xFFFFFFFF
    return data + masked.to_bytes(CHECKSUM_BYTES, "little")


def _verify_checksum(buffer: bytes, size: int) -> bytes:
    if (
        len(buffer) != size + CHECKSUM_BYTES
        or _append_checksum(buffer[:size]) != buffer
    ):
        raise CorruptRecordError(
            "A record is cut short or does not match its checksum."
        )
    return buffer[:size]


def _payload_length(record: bytes) -> int:
    return int.from_bytes(
        _verify_checksum(record[:HEADER_BYTES], LENGTH_BYTES), "little"
    )


def frame(doc_id: int, ids: np.ndarray) -> bytes:
    """Encode one document as a record, using two bytes per token id if all ids fit and four otherwise."""
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    payload = (
        struct.pack(PAYLOAD_HEADER_FORMAT, doc_id, width)
        + ids.astype(f"<u{width}").tobytes()
    )
    return _append_checksum(
        len(payload).to_bytes(LENGTH_BYTES, "little")
    ) + _append_checksum(payload)


def decode_record(record: bytes) -> tuple[int, np.ndarray]:
    """Verify both checksums and return the record's ``doc_id`` and token ids."""
    payload = _verify_checksum(record[HEADER_BYTES:], _payload_length(record))
    doc_id, width = struct.unpack_from(PAYLOAD_HEADER_FORMAT, payload)
    return doc_id, np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(PAYLOAD_HEADER_FORMAT)
    )


def scan_shard(shard: BinaryIO) -> Iterator[tuple[int, np.ndarray]]:
    """Read all records in a shard sequentially, as a training job does without the index."""
    while header := shard.read(HEADER_BYTES):
        yield decode_record(
            header + shard.read(_payload_length(header) + CHECKSUM_BYTES)
        )
