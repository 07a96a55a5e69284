"""Adaptive range coder for token ids, which codes many blocks at once.

Each id is coded in one step by a blend of two predictions: how often every id has
occurred so far, and the one id that followed the last two ids (or the last one)
before. The more often such guesses were right, the more they weigh.

All blocks of a call advance by one id per step, so that a step is a handful of array
operations, and they share what they have learned. Encoder and decoder run the same
model, in whole numbers only.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1024
_HEADER = struct.Struct("<III")  # ids, 32-bit words and CRC-32 of a block's ids

_IDS = 1 << 16
# The shares of all ids add up to 2 ** _SHARE_BITS. Beside a guess of weight n they keep 1 / 2 ** n of the range.
_SHARE_BITS, _MOST = 20, 8
_UNIT = np.uint64(_SHARE_BITS + _MOST)
_WORD, _LEAST = np.uint64(32), np.uint64(1 << 32)
# Entries of the tables of guesses.
_SLOTS = 1 << 18
# Steps after which shares are counted anew; at first it is done more often.
_RENEW = 128


class CorruptBlock(ValueError):
    """A block whose ids do not match its checksum."""


class _Writer:
    def __init__(self, lanes: int, size: int):
        self.low, self.range = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
        # A word takes a carry later, so it has room for more than 32 bits.
        self.words, self.used = np.zeros((lanes, size + 3), np.uint64), np.ones(lanes, np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        """Go on with a part of each range, and write a word where the range gets short."""
        n = len(start)
        low, width = self.low[:n], self.range[:n]
        unit = width >> _UNIT
        step = unit * start
        low += step
        carried = np.flatnonzero(low < step)
        if len(carried):
            self.words[carried, self.used[carried] - 1] += np.uint64(1)
        np.multiply(unit, size, out=width)
        short = np.flatnonzero(width < _LEAST)
        self.words[short, self.used[short]] = low[short] >> _WORD
        self.used[short] += 1
        low[short] <<= _WORD
        width[short] <<= _WORD

    def finish(self) -> list[bytes]:
        every = np.arange(len(self.low))
        for _ in range(2):
            self.words[every, self.used] = self.low >> _WORD
            self.used += 1
            self.low <<= _WORD
        for i in range(self.words.shape[1] - 1, 0, -1):
            self.words[:, i - 1] += self.words[:, i] >> _WORD
        return [row[1:n].astype("<u4").tobytes() for row, n in zip(self.words, self.used)]


class _Reader:
    def __init__(self, blocks: list[bytes]):
        lanes = len(blocks)
        self.range = np.full(lanes, 2**64 - 1, np.uint64)
        self.words = np.zeros((lanes, max(map(len, blocks)) // 4 + 3), np.uint32)
        for row, block in zip(self.words, blocks):
            row[: len(block) // 4] = np.frombuffer(block, "<u4")
        self.used = np.full(lanes, 2)
        # How far the code lies above the low end of the range.
        self.code = self.words[:, 0].astype(np.uint64) << _WORD | self.words[:, 1]

    def place(self, lanes: int) -> np.ndarray:
        """Where in its range the code of each block lies."""
        at = self.code[:lanes] // (self.range[:lanes] >> _UNIT)
        return np.minimum(at, np.uint64((1 << int(_UNIT)) - 1)).view(np.int64)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        n = len(start)
        code, width = self.code[:n], self.range[:n]
        unit = width >> _UNIT
        code -= unit * start
        np.multiply(unit, size, out=width)
        short = np.flatnonzero(width < _LEAST)
        # A damaged block may ask for more than there is; its checksum tells.
        at = np.minimum(self.used[short], self.words.shape[1] - 1)
        code[short] = code[short] << _WORD | self.words[short, at]
        self.used[short] += 1
        width[short] <<= _WORD


def _shares(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the share of each id starts, with the end of the last, and the id at every place.

    Every id has a share of 1, so that all can be coded; the rest is dealt out by ``counts``.
    """
    shares = 1 + counts * ((1 << _SHARE_BITS) - _IDS) // max(int(counts.sum()), 1)
    shares[np.argmax(counts)] += (1 << _SHARE_BITS) - shares.sum()
    return np.concatenate(([0], np.cumsum(shares))), np.repeat(np.arange(_IDS, dtype=np.uint16), shares)


def _run(coder: _Writer | _Reader, lengths: np.ndarray, ids: np.ndarray | None) -> np.ndarray:
    """Code all blocks (longest first) with either coder; returns their ids, one row per step."""
    steps = int(lengths.max(initial=0))
    out = np.zeros((steps, len(lengths)), np.int64) if ids is None else np.ascontiguousarray(ids.T)
    # Each guess is an id and, in its lowest two bits, how far it is trusted.
    by_one, by_two = np.zeros(_SLOTS, np.int32), np.zeros(_SLOTS, np.int32)
    # For each state of trust, how often there was a guess, how often it was wrong, and its weight.
    tried, wrong, weights = np.zeros(16, np.int64), np.zeros(16, np.int64), np.zeros(16, np.int64)
    outcomes = np.zeros((_RENEW, len(lengths)), np.uint8)
    counts, renewed = np.zeros(_IDS, np.int64), 0
    starts, owners = _shares(counts)
    last = before = np.zeros(len(lengths), np.int64)
    for step, n in enumerate(np.searchsorted(-lengths, -np.arange(steps), "left").tolist()):
        last, before = last[:n], before[:n]
        one, two = last * 40503 & _SLOTS - 1, last * 40503 + before * 30011 & _SLOTS - 1
        said_one, said_two = by_one[one], by_two[two]
        state = (said_two & 3) << 2 | said_one & 3
        guess = np.where(said_two & 3, said_two, said_one).astype(np.int64) >> 2
        # The shares of all ids shrink to make room for the guess, which has the room on top of its own share.
        scale = _MOST - weights[state]
        room = (1 << _SHARE_BITS + _MOST) - (1 << _SHARE_BITS + scale)
        if ids is None:
            place = coder.place(n)
            inside, behind = place - (starts[guess] << scale), place - room
            value = owners[np.where(inside < 0, place, np.maximum(behind, 0)) >> scale].astype(np.int64)
            value = np.where((inside >= 0) & ((behind < 0) | (value < guess)), guess, value)
            out[step, :n] = value
        else:
            value = out[step, :n]
        right, start = value == guess, starts[value]
        size = (starts[value + 1] - start << scale) + room * right
        coder.narrow(((start << scale) + room * (value > guess)).view(np.uint64), size.view(np.uint64))
        for table, slot, said in ((by_one, one, said_one), (by_two, two, said_two)):
            trust = said & 3
            # Where blocks meet in a slot, the last one's guess stays, for encoder and decoder alike.
            table[slot] = np.where(said >> 2 == value, said + (trust < 3), np.where(trust > 1, said - 2, value << 2 | 1))
        outcomes[step - renewed, :n] = state << 1 | right
        before, last = last, value
        if step + 1 - renewed >= min(_RENEW, max(1, renewed)):
            found = np.bincount(outcomes[: step + 1 - renewed].ravel(), minlength=32)
            tried += found[::2] + found[1::2]
            wrong += found[::2]
            weights = (wrong[:, None] + 1 < (tried[:, None] * 3 >> np.arange(2, _MOST + 2))).sum(1)
            counts += np.bincount(out[renewed : step + 1].ravel(), minlength=_IDS)
            starts, owners = _shares(counts)
            renewed = step + 1
    return out.T


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Code ids below 65,536 in blocks of ``block_ids``, each with its own checksum."""
    if len(ids) and int(ids.max()) >= _IDS:
        raise ValueError("ids must be below 65536")
    if not len(ids):
        return b""
    lengths = np.full(-(-len(ids) // block_ids), block_ids)
    lengths[-1] = len(ids) - block_ids * (len(lengths) - 1)
    table = np.zeros((len(lengths), int(lengths[0])), np.int64)
    table.ravel()[: len(ids)] = ids
    writer = _Writer(len(lengths), int(lengths[0]))
    _run(writer, lengths, table)
    out = []
    for n, row, words in zip(lengths.tolist(), table, writer.finish()):
        out += [_HEADER.pack(n, len(words) // 4, zlib.crc32(row[:n].astype("<u4").tobytes())), words]
    return b"".join(out)


def decode(data: bytes) -> np.ndarray:
    """The ids of ``encode``; raises ``CorruptBlock`` if any block fails its checksum."""
    lengths, sums, blocks, at = [], [], [], 0
    while at < len(data):
        if at + _HEADER.size > len(data):
            raise CorruptBlock(f"no whole header at byte {at}")
        n, words, checksum = _HEADER.unpack_from(data, at)
        at += _HEADER.size
        lengths.append(n)
        sums.append(checksum)
        blocks.append(data[at : at + 4 * words])
        at += 4 * words
        if at > len(data):
            raise CorruptBlock("the last block is cut off")
    if not blocks:
        return np.zeros(0, np.uint32)
    if lengths != sorted(lengths, reverse=True):
        raise CorruptBlock("block lengths are damaged")
    table = _run(_Reader(blocks), np.array(lengths), None).astype("<u4")
    rows = [row[:n] for row, n in zip(table, lengths)]
    for k, (row, checksum) in enumerate(zip(rows, sums)):
        if zlib.crc32(row.tobytes()) != checksum:
            raise CorruptBlock(f"block {k} does not match its checksum")
    return np.concatenate(rows)
