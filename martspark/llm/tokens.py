"""Word positions and hashes of whole Arrow text columns, computed with numpy.

Texts are taken in chunks of bounded size, so memory depends on the longest
text and not on the size of a batch.  Every text is read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
GRAM_BASE = np.uint64(0xD6E8FEB86659FD93)

_BYTES = np.arange(256)
#: Everything but ASCII white space belongs to a word.
NOT_SPACE = ~((_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D)))
#: ASCII digits, ASCII letters and every character beyond ASCII belong to a word.
ALPHANUMERIC = (
    ((_BYTES >= 0x30) & (_BYTES <= 0x39))
    | ((_BYTES >= 0x41) & (_BYTES <= 0x5A))
    | ((_BYTES >= 0x61) & (_BYTES <= 0x7A))
    | (_BYTES >= 0x80)
)
#: A-Z to a-z, every other byte to itself.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES).astype(np.uint8)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the word base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(WORD_BASE), -1, 1 << 64))
    ups, downs = np.full(size, WORD_BASE), np.full(size, inverse)
    ups[0] = downs[0] = 1
    return np.cumprod(ups, dtype=np.uint64), np.cumprod(downs, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; distinct values stay distinct."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


@dataclass
class Chunk:
    """Some whole texts: their bytes, and where each text and word begins and ends."""

    data: np.ndarray
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]
    starts: np.ndarray  # byte where each word starts
    ends: np.ndarray
    first: np.ndarray  # text i has the words first[i]:first[i + 1]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, ends: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its part up to ``ends``."""
        size = 1 << max(20, int(len(self.data)).bit_length())
        ups, downs = _powers(size)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * ups[: len(self.data)], out=sums[1:])
        ends = self.ends if ends is None else ends
        return mix((sums[ends] - sums[self.starts]) * downs[self.starts])

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.first))


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for at in range(size):
        out = out * GRAM_BASE + hashes[at : at + count]
    return out


def _chunk(data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Chunk:
    inside = word_bytes[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Chunk(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def chunks(
    texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False
) -> Iterator[Chunk]:
    """The texts in order, some at a time; a null text counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        part = data[offsets[row] : offsets[stop]]
        yield _chunk(LOWER[part] if lower else part, offsets[row : stop + 1] - offsets[row], word_bytes)
        row = stop


def text_hashes(words: list[str]) -> np.ndarray:
    """The hashes that :meth:`Chunk.hashes` gives these words."""
    if not words:
        return np.zeros(0, np.uint64)
    everything = np.ones(256, bool)
    return np.concatenate([c.hashes() for c in chunks(pa.array(words), everything)])
