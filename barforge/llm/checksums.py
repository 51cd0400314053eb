"""CRC-32 of any substring from the running checksums of the whole, without reading the bytes again.

A CRC is linear over GF(2): the checksum of a text AB is that of A, shifted
by the length of B, plus that of B.  Adding the shifted checksum of a prefix
to the checksum of a longer prefix therefore cancels the common part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

SHORT = 256


@lru_cache(maxsize=1)
def _byte_table() -> np.ndarray:
    """The CRC-32 remainder of each byte (reflected polynomial 0xEDB88320)."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0))
    return table


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    """A linear map given by its values for each of the four bytes."""
    return table[0][crc & 255] ^ table[1][(crc >> 8) & 255] ^ table[2][(crc >> 16) & 255] ^ table[3][crc >> 24]


@lru_cache(maxsize=1)
def _short_shifts() -> np.ndarray:
    """Maps that shift a checksum by 0 to ``SHORT - 1`` bytes, as one flat array of 1,024 values each."""
    step = _byte_table()
    out = np.empty((SHORT, 4, 256), np.uint32)
    out[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    for k in range(1, SHORT):
        out[k] = step[out[k - 1] & 255] ^ (out[k - 1] >> 8)
    return out.ravel()


def _long_shifts() -> Iterator[np.ndarray]:
    """Maps that shift by ``SHORT``, twice that, four times that and so on."""
    step = _byte_table()
    last = _short_shifts()[-1024:].reshape(4, 256)
    table = step[last & 255] ^ (last >> 8)
    while True:
        yield table
        table = _apply(table, table)


def shift(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums shifted by as many bytes as ``length`` says."""
    flat, base = _short_shifts(), (length & (SHORT - 1)) * 1024
    out = flat[base + (crc & 255)]
    for k in (1, 2, 3):
        out ^= flat[base + 256 * k + ((crc >> (8 * k)) & 255)]
    rest = length >> 8
    for table in _long_shifts():
        if not rest.any():
            return out
        odd = np.flatnonzero(rest & 1)
        out[odd] = _apply(table, out[odd])
        rest = rest >> 1


def append_byte(crc: np.ndarray, byte: int) -> np.ndarray:
    """Checksums after one more byte."""
    inner = ~crc
    return ~(_byte_table()[(inner ^ np.uint32(byte)) & 255] ^ (inner >> 8))


def substring(before: np.ndarray, through: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of the last ``length`` bytes of prefixes, from those before and through these bytes."""
    return through ^ shift(before, length)
