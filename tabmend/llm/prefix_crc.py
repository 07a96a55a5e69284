"""CRC-32 of every run of words in a text, from the running CRCs of one scan."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np

# The reflected polynomial of CRC-32.
POLYNOMIAL = 0xEDB88320
# A length is cut into digits of so many bits; each digit has its own table of shifts.
DIGIT_BITS = 5


def _step_table() -> np.ndarray:
    """The CRC register after one more byte, for each value of its lowest byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, table >> 1 ^ np.uint32(POLYNOMIAL), table >> 1)
    return table


STEP = _step_table()


def _shifted(tables: np.ndarray, crc: np.ndarray, digits: np.ndarray | int = 0) -> np.ndarray:
    """Apply the linear map in ``tables[digits]``, which has one table for each of the four bytes of a CRC."""
    flat, at = tables.reshape(-1), digits * 1024
    out = flat[at + (crc & 255)]
    for byte in (1, 2, 3):
        out ^= flat[at + 256 * byte + (crc >> np.uint32(8 * byte) & 255)]
    return out


@lru_cache(maxsize=None)
def _zero_tables(level: int) -> np.ndarray:
    """For each digit d, the tables that append d * 2 ** (DIGIT_BITS * level) zero bytes to a CRC."""
    identity = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    if level == 0:
        one = STEP[identity & 255] ^ identity >> np.uint32(8)
    else:
        below = _zero_tables(level - 1)
        # One more than the largest digit of the level below.
        one = _shifted(below[-1], _shifted(below[1], identity))
    tables = [identity]
    for _ in range((1 << DIGIT_BITS) - 1):
        tables.append(_shifted(one, tables[-1]))
    return np.stack(tables)


def append_zeros(crc: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Multiply each CRC by x ** (8 * length) in GF(2): its share in the CRC of a text that much longer."""
    level = 0
    while lengths.any():
        crc = _shifted(_zero_tables(level), crc, lengths & (1 << DIGIT_BITS) - 1)
        lengths, level = lengths >> DIGIT_BITS, level + 1
    return crc


def run_crcs(texts: list[list[bytes]], longest: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``longest`` consecutive words of each text, joined by one space.

    Returns the CRCs and, for each, the number of its text. The words are scanned once,
    with a space before each. The CRC of a prefix that ends with a run is that of the
    prefix before the run, shifted by the length of the run, plus that of the run. So
    each run takes one shift and one XOR, however long it is.
    """
    words = list(chain.from_iterable(texts))
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    if not words:
        return np.zeros(0, np.uint32), owner
    crc, running = 0, [0]
    for word in words:
        crc = crc32(b" " + word, crc)
        running.append(crc)
    # The CRC up to the end of each word, and the same with the space behind it, where the next one starts.
    ends = np.array(running, np.uint32)
    register = ~ends
    starts = ~(STEP[(register ^ 32) & 255] ^ register >> np.uint32(8))
    spaces = np.flatnonzero(np.frombuffer(b" ".join([*words, b""]), np.uint8) == 32)
    first = np.concatenate(([0], spaces + 1))
    crcs, owners = [], []
    for n in range(1, min(longest, len(words)) + 1):
        inside = np.flatnonzero(owner[: len(words) - n + 1] == owner[n - 1 :])
        last = inside + n - 1
        crcs.append(append_zeros(starts[inside], spaces[last] - first[inside]) ^ ends[last + 1])
        owners.append(owner[inside])
    return np.concatenate(crcs), np.concatenate(owners)
