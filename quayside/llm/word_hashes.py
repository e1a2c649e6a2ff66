"""Words of many texts as 64-bit hashes, computed on whole arrays of bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_LOWER = np.arange(256, dtype="uint8")
_LOWER[65:91] += 32  # A-Z
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Texts are taken together until they have so many characters; a longer text comes alone.
SLICE_CHARS = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (one to one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Ascending powers of the base and of its inverse modulo 2^64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, "uint64")

    def to(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < length:
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(length - 1, base)), dtype="uint64")
                                  for base in (_BASE, _BASE_INVERSE))
        return self.up[:length], self.down[:length]


_POWERS = _Powers()


def hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words start (one entry more than texts).

    Words are runs of anything but blanks (space, tab to carriage return), with
    A-Z in lower case.
    """
    encoded = [text.encode("utf-8") for text in texts]
    data = _LOWER[np.frombuffer(b"\n".join(encoded) + b"\n", "uint8")]
    blank = _BLANK[data]
    turns = np.flatnonzero(np.diff(blank, prepend=True))
    starts, ends = turns[::2], turns[1::2]
    up, down = _POWERS.to(len(data) + 1)
    sums = np.zeros(len(data) + 1, "uint64")
    np.cumsum((data + np.uint64(1)) * up[:-1], out=sums[1:])
    texts_at = np.cumsum([0] + [len(part) + 1 for part in encoded])
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, texts_at)


def free_text_memory() -> None:
    """Give back what Arrow holds of batches that are done; a worker lives on and would keep it beside its next task."""
    pa.default_memory_pool().release_unused()


def slices(texts: list[str], chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together have about ``chars`` characters."""
    first = total = 0
    for at, text in enumerate(texts):
        if at > first and total + len(text) > chars:
            yield first, at
            first, total = at, 0
        total += len(text)
    if first < len(texts):
        yield first, len(texts)
