"""Asymmetric numeral systems (ANS) over numpy: blocks of symbols under one shared frequency table.

Each of a block's lanes has a state of its own and takes every so many-th symbol, so one
numpy step codes a symbol for all lanes.  Lanes put bits they can't hold into one common
list of 32-bit words.  The states at a checkpoint are all it takes to decode from there.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np

#: Frequencies add up to 2 to this power.
SCALE_BITS = 20
#: States stay from here to 2**63.
LOW = np.uint64(1 << 31)
MOST_LANES = 2048
#: Symbols a lane gets at least, so that its state doesn't outweigh them.
LANE_SYMBOLS = 256
#: Steps between two checkpoints.
CHECKPOINT = 256

_WORD, _MASK, _SCALE = np.uint64(32), np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to the common total, at least 1 each, so that any symbol can be coded."""
    room = (1 << SCALE_BITS) - len(counts)
    if room < len(counts):
        raise ValueError(f"{len(counts)} symbols are too many for a scale of {SCALE_BITS} bits")
    scaled = 1 + np.floor(counts / max(1, counts.sum()) * room).astype(np.int64)
    scaled[np.argmax(scaled)] += (1 << SCALE_BITS) - scaled.sum()
    return scaled


@dataclass
class Block:
    """``states`` has one row per checkpoint, ``left`` the words still unread there, and ``checksums`` those of the symbols up to the next."""

    size: int
    words: np.ndarray
    states: np.ndarray
    left: np.ndarray
    checksums: np.ndarray


class BlockCoder:
    """Encodes and decodes blocks of symbols 0, 1, 2 ... with the given scaled frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.symbol_at = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)
        self.full = self.frequency << np.uint64(63 - SCALE_BITS)

    def encode(self, symbols: np.ndarray) -> Block:
        """One block of ``symbols``; it may be empty."""
        lanes = min(MOST_LANES, max(1, len(symbols) // LANE_SYMBOLS))
        state = np.full(lanes, LOW)
        written, count, states, left = [], 0, [], []
        steps = range(0, len(symbols), lanes)
        for step in reversed(range(len(steps))):
            part = symbols[steps[step] : steps[step] + lanes]
            held, frequency = state[: len(part)], self.frequency[part]
            full = np.flatnonzero(held >= self.full[part])
            if len(full):
                written.append(held[full].astype(np.uint32))  # the low 32 bits
                count += len(full)
                held[full] >>= _WORD
            quotient = held // frequency
            held[:] = (quotient << _SCALE) + (held - quotient * frequency) + self.start[part]
            if step % CHECKPOINT == 0:
                states.append(state.copy())
                left.append(count)
        words = np.concatenate(written[::-1]) if written else np.zeros(0, np.uint32)
        checksums = [crc32(symbols[i : i + lanes * CHECKPOINT].astype("<u4").tobytes()) for i in range(0, len(symbols), lanes * CHECKPOINT)]
        return Block(len(symbols), words, np.array(states[::-1], np.uint64).reshape(-1, lanes), np.array(left[::-1], np.int64), np.array(checksums, np.uint32))

    def decode(self, block: Block, first: int = 0, last: int | None = None) -> np.ndarray:
        """Symbols ``first`` to ``last`` of a block, read from the checkpoint before; damage raises an error."""
        last = block.size if last is None else min(last, block.size)
        if first >= last:
            return np.zeros(0, np.uint32)
        span = block.states.shape[1] * CHECKPOINT
        parts = [self._segment(block, i, min(span, block.size - i * span)) for i in range(first // span, (last - 1) // span + 1)]
        return np.concatenate(parts)[first % span :][: last - first]

    def _segment(self, block: Block, checkpoint: int, size: int) -> np.ndarray:
        """The symbols from one checkpoint to the next."""
        state = block.states[checkpoint].copy()
        lanes, place = len(state), len(block.words) - int(block.left[checkpoint])
        found = np.empty(size, np.uint32)
        for start in range(0, size, lanes):
            held = state[: size - start]
            slot = held & _MASK
            part = self.symbol_at[slot]
            held[:] = self.frequency[part] * (held >> _SCALE) + slot - self.start[part]
            low = np.flatnonzero(held < LOW)
            if len(low):
                words = block.words[place : place + len(low)]
                if len(words) < len(low):
                    raise ValueError("damaged block: it ends too early")
                held[low] = (held[low] << _WORD) | words
                place += len(low)
            found[start : start + lanes] = part
        if crc32(found.astype("<u4").tobytes()) != block.checksums[checkpoint]:
            raise ValueError("damaged block: wrong checksum")
        return found
