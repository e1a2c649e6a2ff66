"""Token ids of many strings as flat arrays: every distinct string is encoded once.

A Python object per word takes ten times the memory of its text; these helpers
keep strings and ids in Arrow arrays, so a worker can remember very many.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are encoded together until they have so many bytes; a longer text comes alone.
SLICE_BYTES = 8 << 20


def lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Flat ``values`` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int32()))


def join_lists(parts: list) -> pa.ListArray:
    """One list for each sequence of ids."""
    arrays = [np.asarray(part, "int32") for part in parts]
    return lists(np.concatenate([np.zeros(0, "int32"), *arrays]), np.array([len(part) for part in arrays], "int64"))


def gather(found: pa.ListArray, which: np.ndarray, groups: np.ndarray) -> pa.ListArray:
    """The chosen lists joined in groups, which start at the places ``groups`` (one entry more than groups)."""
    sizes = found.value_lengths().to_numpy()[which]
    offsets = np.append(0, np.cumsum(sizes))[groups]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found.take(pa.array(which)).flatten())


def replace_lists(found: pa.ListArray, where: np.ndarray, new: pa.ListArray) -> pa.ListArray:
    """``found`` with the lists at the true places of ``where`` replaced by those of ``new``, in order."""
    which = np.where(where, len(found) + np.cumsum(where) - 1, np.arange(len(found)))
    return gather(pa.concat_arrays([found, new]), which, np.arange(len(found) + 1))


class KnownStrings:
    """Ids of strings, encoded when first met; starts afresh beyond ``most`` strings."""

    def __init__(self, encode: Callable[[list[str]], pa.ListArray], most: int):
        self.encode, self.most = encode, most
        self.strings, self.ids = pa.array([], pa.string()), lists(np.zeros(0), np.zeros(0))

    def places(self, strings: pa.StringArray) -> np.ndarray:
        """Where ``self.ids`` has the ids of some distinct strings."""
        if len(self.strings) > self.most:
            self.strings, self.ids = self.strings[:0], self.ids[:0]
        known = pc.index_in(strings, value_set=self.strings)
        new = strings.filter(known.is_null())
        places = pc.fill_null(known, -1).to_numpy().copy()
        places[places < 0] = len(self.strings) + np.arange(len(new))
        self.strings, self.ids = pa.concat_arrays([self.strings, new]), pa.concat_arrays([self.ids, self.encode(new.to_pylist())])
        return places


def text_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts whose column ``text`` has about ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype="int64")
    first = 0
    while first < len(batch):
        limit = (ends[first - 1] if first else 0) + size
        last = max(first + 1, int(np.searchsorted(ends, limit, "right")))
        yield batch.slice(first, last - first)
        first = last
