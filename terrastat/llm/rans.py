"""A static range asymmetric numeral system (rANS) for token ids, in numpy.

A segment of ids is cut into blocks of equal length that share one table of frequencies. All blocks
are coded at once, one id of each per step. Each block keeps its final state and the place of its
first word (the checkpoint from which it can be decoded alone) and a CRC-32 of its ids.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

#: Frequencies add up to 2**SCALE; a state stays in [2**31, 2**63) and sheds words of 32 bits.
SCALE = 20
LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_K = np.uint64(SCALE)
_MASK = np.uint64((1 << SCALE) - 1)
MAGIC = b"rANS1"
HEAD = struct.Struct("<5sQIIQI")


def frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2**SCALE, with at least 1 for each id that occurs."""
    total = counts.sum()
    scaled = np.maximum((counts * ((1 << SCALE) / total)).astype(np.int64), counts > 0)
    excess = int(scaled.sum()) - (1 << SCALE)
    if excess < 0:
        scaled[counts.argmax()] -= excess
    while excess > 0:  # rare ids were rounded up; the frequent ones give way
        room = scaled - 1
        cut = np.minimum(room, np.ceil(room * (excess / max(1, room.sum()))).astype(np.int64))
        over = np.cumsum(cut) - excess
        cut = np.clip(cut - np.maximum(over, 0), 0, cut)
        scaled -= cut
        excess -= int(cut.sum())
    return scaled


def encode(ids: np.ndarray, blocks: int = 1024) -> bytes:
    """One segment: header, table, checkpoints, checksums and words."""
    n = len(ids)
    blocks = max(1, min(blocks, n // 64))
    steps = -(-n // blocks)
    every = np.bincount(ids)  # ids come from a vocabulary, so there are few
    symbols = np.flatnonzero(every)
    counts = every[symbols]
    codes = (np.cumsum(every > 0) - 1)[ids]
    grid = np.zeros(blocks * steps, np.int64)  # the end is filled up with the first symbol
    grid[:n] = codes
    grid = grid.reshape(blocks, steps)
    if not n:
        return HEAD.pack(MAGIC, 0, 0, 0, 0, 0)
    freq = frequencies(counts)
    start = np.concatenate(([0], np.cumsum(freq)[:-1])).astype(np.uint64)
    share = freq.astype(np.uint64)
    state = np.full(blocks, LOW)
    words = np.zeros((steps, blocks), np.uint32)
    shed = np.zeros((steps, blocks), bool)
    by_step = np.ascontiguousarray(grid.T)
    top = share << np.uint64(63 - SCALE)
    for at in range(steps - 1, -1, -1):
        code = by_step[at]
        f = share[code]
        full = state >= top[code]
        shed[at], words[at] = full, state.astype(np.uint32)
        state = np.where(full, state >> _WORD, state)
        quotient = state // f
        state = (quotient << _K) + (state - quotient * f) + start[code]
    shed, words = shed.T, words.T
    padded = np.zeros(blocks * steps, np.uint32)
    padded[:n] = ids
    sums = np.array([zlib.crc32(row) for row in padded.reshape(blocks, steps)], np.uint32)
    table = zlib.compress(np.diff(symbols, prepend=0).astype(np.uint32).tobytes()
                          + freq.astype(np.uint32).tobytes(), 1)
    body = words[shed]
    return b"".join((HEAD.pack(MAGIC, n, blocks, len(symbols), len(body), len(table)), table,
                     state.tobytes(), shed.sum(1, dtype=np.uint32).tobytes(), sums.tobytes(),
                     body.tobytes()))


def decode(data: bytes, only: slice = slice(None)) -> np.ndarray:
    """The ids of a segment, or those of some of its blocks; a damaged block raises ValueError."""
    magic, n, blocks, kinds, length, size = HEAD.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a segment of token ids")
    if not n:
        return np.zeros(0, np.uint32)
    steps, at = -(-n // blocks), HEAD.size + size
    table = np.frombuffer(zlib.decompress(data[HEAD.size:at]), np.uint32)
    symbols, freq = np.cumsum(table[:kinds], dtype=np.uint32), table[kinds:].astype(np.uint64)
    start = np.concatenate(([0], np.cumsum(freq)[:-1])).astype(np.uint64)
    parts = []
    for kind, count in ((np.uint64, blocks), (np.uint32, blocks), (np.uint32, blocks), (np.uint32, length)):
        parts.append(np.frombuffer(data, kind, count, at))
        at += parts[-1].nbytes
    state, used, sums, words = parts
    place = (np.cumsum(used, dtype=np.int64) - used)[only]
    state, sums = state[only].copy(), sums[only]
    words = np.append(words, np.uint32(0))
    slots = np.repeat(np.arange(kinds, dtype=np.int32), freq.astype(np.int64))
    out = np.empty((steps, len(state)), np.int32)
    for step in range(steps):
        slot = state & _MASK
        code = slots[slot]
        out[step] = code
        state = freq[code] * (state >> _K) + slot - start[code]
        short = state < LOW
        state = np.where(short, (state << _WORD) | words[np.minimum(place, length)], state)
        place += short
    ids = symbols[np.ascontiguousarray(out.T)]
    last = range(blocks)[only]
    for row, block, checksum in zip(ids, last, sums, strict=True):
        filled = max(0, min(steps, n - block * steps))
        row[filled:] = 0
        if zlib.crc32(row) != checksum:
            raise ValueError(f"block {block} doesn't match its checksum")
    ends = [max(0, min(steps, n - block * steps)) for block in last]
    if all(end == steps for end in ends):
        return ids.ravel()
    return np.concatenate([row[:end] for row, end in zip(ids, ends, strict=True)])
