"""CRC-32C of many byte strings at once, as record files store it."""

from __future__ import annotations

import numpy as np

POLYNOMIAL = 0x82F63B78  # Castagnoli, reflected
CHUNK = 256


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ POLYNOMIAL, table >> 1).astype(np.uint32)
    return table


def _apply(operator: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given by one table for each of their bytes."""
    out = operator[0][crc & 255]
    for i in (1, 2, 3):
        out = out ^ operator[i][crc >> np.uint32(8 * i) & 255]
    return out


def _operators() -> list[np.ndarray]:
    """Maps that carry a CRC over 1, 2, 4, ... zero bytes."""
    lanes = np.arange(256, dtype=np.uint32) << np.uint32(8) * np.arange(4, dtype=np.uint32)[:, None]
    maps = [lanes >> 8 ^ TABLE[lanes & 255]]
    while len(maps) < 40:
        maps.append(_apply(maps[-1], maps[-1]))
    return maps


TABLE = _byte_table()
ZEROS = _operators()
EIGHT = [TABLE]
while len(EIGHT) < 8:
    EIGHT.append(EIGHT[-1] >> 8 ^ TABLE[EIGHT[-1] & 255])


def _over_zeros(crc: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
    for bit in range(int(n_bytes.max(initial=0)).bit_length()):
        crc = np.where(n_bytes >> bit & 1, _apply(ZEROS[bit], crc), crc)
    return crc


def crc32c(parts: list[bytes]) -> np.ndarray:
    """The CRC-32C of each byte string.

    Every string is cut into chunks, counted from its end and padded in front, where zeros change
    nothing.  All chunks advance together; a chunk's value is then carried over the bytes behind it.
    """
    if not parts:
        return np.zeros(0, np.uint32)
    lengths = np.array([len(p) for p in parts])
    chunks = np.maximum(1, -(-lengths // CHUNK))
    ends = np.cumsum(chunks)
    padded = bytearray(int(ends[-1]) * CHUNK)
    for part, end in zip(parts, (ends * CHUNK).tolist()):
        padded[end - len(part) : end] = part
    rows = np.frombuffer(padded, "<u8").reshape(-1, CHUNK // 8)
    crc = np.zeros(len(rows), np.uint32)
    for column in range(CHUNK // 8):
        word = rows[:, column] ^ crc
        crc = EIGHT[7][word & 255]
        for i in range(1, 8):
            crc = crc ^ EIGHT[7 - i][word >> np.uint64(8 * i) & 255]
    behind = (np.repeat(ends, chunks) - 1 - np.arange(len(rows))) * CHUNK
    whole = np.bitwise_xor.reduceat(_over_zeros(crc, behind), ends - chunks)
    start = np.full(len(parts), 0xFFFFFFFF, np.uint32)
    return whole ^ _over_zeros(start, lengths) ^ np.uint32(0xFFFFFFFF)


def masked(crc: np.ndarray) -> np.ndarray:
    """The rotated and shifted form in which record files keep a checksum."""
    return (crc >> 15 | crc << 17) + np.uint32(0xA282EAD8)
