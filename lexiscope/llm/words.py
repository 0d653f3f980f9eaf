"""Arrow text batches as numpy arrays of word numbers, for operators that work inside tasks."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``CHUNK_BYTES`` of text, at least one row each; nulls become empty."""
    for batch in batches:
        k = batch.schema.get_field_index(column)
        text = batch.column(k)
        batch = batch.set_column(k, column, pc.fill_null(text, pa.scalar("", text.type)))
        ends = np.cumsum(pc.binary_length(batch.column(k)).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + CHUNK_BYTES, side="right")))
            yield batch.slice(at, to - at)
            at = to


def numbered(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Offsets of each list, the number of every element among the distinct ones, and those in order."""
    offsets = lists.offsets.to_numpy()
    coded = lists.flatten().dictionary_encode()
    return offsets - offsets[0], coded.indices.to_numpy(), coded.dictionary.to_pylist()


class UnitEncoder:
    """Encodes texts as the joined codes of their units, working out each distinct unit once.

    ``encode`` turns a list of units, sorted by length, into one sequence of integers each.  Results are kept across
    batches until ``most_units`` are held, then forgotten together.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[Sequence[int]]], most_units: int = 150_000):
        self.encode, self.most_units = encode, most_units
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.codes, self.ends = array("I"), array("q", [0])

    def join(self, offsets: np.ndarray, numbers: np.ndarray, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(codes of all texts, offsets of each text in them) for texts given as by ``numbered``."""
        if len(self.numbers) + len(units) > self.most_units:
            self._forget()
        new = sorted((u for u in units if u not in self.numbers), key=len)
        for unit, codes in zip(new, self.encode(new) if new else ()):
            self.numbers[unit] = len(self.numbers)
            self.codes.extend(codes)
            self.ends.append(len(self.codes))
        at = np.fromiter((self.numbers[u] for u in units), np.int64, len(units))[numbers]
        ends = np.array(self.ends)
        starts, sizes = ends[at], ends[at + 1] - ends[at]
        after = np.concatenate([[0], np.cumsum(sizes)])
        where = np.repeat(starts - after[:-1], sizes) + np.arange(after[-1])
        return np.array(self.codes, np.uint32)[where], after[offsets]
