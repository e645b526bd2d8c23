"""Many texts as one run of UTF-8 bytes, so that tasks can work on them with array operations."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# A task works on so much text, and so many texts, at a time. A longer text is worked on alone and whole.
CHUNK_BYTES = 4 << 20
CHUNK_TEXTS = 4096


def byte_table(classes: Mapping[bytes, int], default: int = 0) -> bytes:
    """A table for `Texts.classify` that gives each listed byte its number; later entries win."""
    numbers = {byte: number for members, number in classes.items() for byte in members}
    return bytes(numbers.get(byte, default) for byte in range(256))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of some consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


class Words(NamedTuple):
    """The words of some texts. Work that depends on a word alone is done once, on `distinct`.

    Word `i` is `distinct[numbers[i]]` and begins at byte `starts[i]`. `bounds` divides the words among the texts.
    """

    distinct: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def total_by_text(self, value_of_distinct: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_bounds(value_of_distinct[self.numbers])[self.bounds])


@dataclass(frozen=True)
class Texts:
    """Byte strings laid end to end: number `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> Self:
        """The values of an Arrow string or binary array without nulls."""
        wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(
            array.type
        )
        _, offsets, values = array.buffers()
        bounds = np.frombuffer(
            offsets, np.int64 if wide else np.int32, array.offset + len(array) + 1
        )[array.offset :]
        return cls(
            values[bounds[0] : bounds[-1]].to_pybytes() if values else b"",
            bounds.astype(np.int64) - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.bounds.tolist()))

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def classify(self, table: bytes) -> np.ndarray:
        """Every byte's number in a `byte_table`."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def _word_marks(self, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Whether each byte is the first of a word, and whether it is the last."""
        inside = self.classify(byte_table({separators: 0}, default=1)).view(bool)
        joined = np.zeros(len(inside) + 1, bool)
        joined[1:-1] = inside[:-1] & inside[1:]
        joined[self.bounds] = False
        return inside & ~joined[:-1], inside & ~joined[1:]

    def count_words(self) -> np.ndarray:
        return np.diff(
            np.searchsorted(
                np.flatnonzero(self._word_marks(WHITE_SPACE)[0]), self.bounds
            )
        )

    def words(self, separators: bytes = WHITE_SPACE) -> Words:
        """Split every text into its longest runs of bytes that are not separators."""
        starts, lasts = map(np.flatnonzero, self._word_marks(separators))
        words = Texts(
            self.data.translate(None, separators), sizes_to_bounds(lasts - starts + 1)
        )
        coded = words.to_arrow().dictionary_encode()
        return Words(
            coded.dictionary,
            coded.indices.to_numpy(),
            starts,
            np.searchsorted(starts, self.bounds),
        )


def iter_chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Divide rows of the given sizes in bytes into consecutive chunks of bounded size."""
    bounds, first = sizes_to_bounds(sizes), 0
    while first < len(sizes):
        fitting = int(np.searchsorted(bounds, bounds[first] + CHUNK_BYTES, "right")) - 1
        end = min(max(fitting, first + 1), first + CHUNK_TEXTS)
        yield slice(first, end)
        first = end


def iter_text_chunks(array: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Cut a column of texts into chunks, each with the rows that it covers."""
    return (
        (rows, Texts.of(array[rows]))
        for rows in iter_chunk_slices(pc.binary_length(array).to_numpy())
    )
