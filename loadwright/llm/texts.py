"""Text batches stored as flat NumPy arrays, so tasks can split and compare words without Python loops."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Temporary arrays are tens of times larger than their input text, so the chunk size bounds task memory.
CHUNK_BYTES = 1 << 20
TEXTS_PER_CHUNK = 1 << 16


def byte_lookup_table(byte_values: bytes | range) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


NOT_SPACE = ~byte_lookup_table(b" \t\n\v\f\r")
UPPER_CASE = byte_lookup_table(range(ord("A"), ord("Z") + 1))
DIGIT = byte_lookup_table(b"0123456789")
# Every non-ASCII character counts as a letter.
LETTER = (
    UPPER_CASE
    | byte_lookup_table(range(ord("a"), ord("z") + 1))
    | byte_lookup_table(range(0x80, 0x100))
)
LETTER_OR_DIGIT = LETTER | DIGIT
UTF8_START_BYTE = ~byte_lookup_table(range(0x80, 0xC0))
FORMAT_CHAR_PATTERN = r"\p{Cf}"
NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
CJK_CHAR_PATTERN = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
_SPACE = re.compile(rb"\s")


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for every (start, size) pair."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each run along the first axis. Empty runs sum to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every sliding window of ``width`` elements that fits within a single run."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Combine the element hashes in each window into a single hash."""
    combined = np.full(len(starts), width, np.uint64)
    for offset in range(width):
        combined = splitmix64(combined + hashes[starts + offset])
    return combined


@dataclass(frozen=True)
class TextBatch:
    """Byte strings in one contiguous buffer: string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array) -> Self:
        """Create a view of an Arrow array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def chunks(self, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[slice, Self]]:
        """Yield (row slice, chunk) pairs of whole texts. Only a single-text chunk can exceed ``chunk_bytes``."""
        start = 0
        while start < len(self):
            max_end = (
                np.searchsorted(self.bounds, self.bounds[start] + chunk_bytes, "right")
                - 1
            )
            end = int(np.clip(max_end, start + 1, start + TEXTS_PER_CHUNK))
            bounds = self.bounds[start : end + 1]
            yield slice(start, end), TextBatch(
                self.data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
            start = end

    def pieces(self) -> Iterator[Self]:
        """Split a single long text into consecutive pieces at whitespace. Any other batch is yielded whole."""
        start = 0
        while len(self) == 1 and (
            space := _SPACE.search(self.data, start + CHUNK_BYTES)
        ):
            yield TextBatch(
                self.data[start : space.start()], np.array([0, space.start() - start])
            )
            start = space.start()
        yield TextBatch(self.data[start:], np.maximum(self.bounds - start, 0))

    def lower(self) -> Self:
        """Lowercase ASCII letters only."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def fold_case(self) -> Self:
        """Lowercase all Unicode letters."""
        return TextBatch.of(pc.utf8_lower(self.to_arrow().view(pa.large_string())))

    def fold_typography(self) -> Self:
        """Normalise to NFKC, remove invisible format characters and replace non-ASCII symbols with spaces.

        Chinese and Japanese have no spaces between words, so each of their characters becomes a separate word.
        """
        decoded = self.to_arrow().view(pa.large_string()).to_pylist()
        strings = pa.array(
            [normalize("NFKC", text) for text in decoded], pa.large_string()
        )
        for pattern, replacement in (
            (FORMAT_CHAR_PATTERN, ""),
            (NON_ASCII_SYMBOL_PATTERN, " "),
            (CJK_CHAR_PATTERN, r" \0 "),
        ):
            strings = pc.replace_substring_regex(strings, pattern, replacement)
        return TextBatch.of(strings)

    def wrap(self, prefix: bytes, suffix: bytes) -> Self:
        """Add a prefix and a suffix to every string."""
        prefix, suffix, separator = (
            pa.scalar(part, pa.large_binary()) for part in (prefix, suffix, b"")
        )
        return TextBatch.of(
            pc.binary_join_element_wise(prefix, self.to_arrow(), suffix, separator)
        )

    def marks(self, byte_table: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that match a :func:`byte_lookup_table`."""
        return np.frombuffer(self.data.tobytes().translate(byte_table.tobytes()), bool)

    def count(self, byte_table: np.ndarray) -> np.ndarray:
        """Count the bytes in each text that match a :func:`byte_lookup_table`."""
        return run_sums(self.marks(byte_table), self.bounds)

    def words(self, byte_table: np.ndarray = NOT_SPACE) -> tuple[Self, np.ndarray]:
        """Return the words (maximal runs of bytes matching ``byte_table``) and the bounds of each text's words."""
        in_word = self.marks(byte_table)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
        word_bytes = np.frombuffer(
            self.data.tobytes().translate(
                None, bytes(np.flatnonzero(~byte_table).tolist())
            ),
            np.uint8,
        )
        return TextBatch(
            word_bytes, sizes_to_bounds(inclusive_ends - starts + 1)
        ), np.searchsorted(starts, self.bounds)

    def join(self, bounds: np.ndarray) -> Self:
        """Join each run of strings into one space-separated string."""
        lists = pa.LargeListArray.from_arrays(bounds, self.to_arrow())
        return TextBatch.of(pc.binary_join(lists, pa.scalar(b" ", pa.large_binary())))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the batch, returning the distinct strings and each string's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a uint64 hash of each string that is deterministic across tasks."""
        lane_counts = (self.sizes + 7) // 8
        lane_offsets = 8 * concat_ranges(np.zeros_like(lane_counts), lane_counts)
        lanes = self.octets()[np.repeat(self.bounds[:-1], lane_counts) + lane_offsets]
        excess_bytes = np.maximum(
            lane_offsets + 8 - np.repeat(self.sizes, lane_counts), 0
        )
        lanes = lanes >> (8 * excess_bytes).view(np.uint64)
        salts = (lane_offsets + 8 - excess_bytes).view(np.uint64) * 0x9E3779B97F4A7C15
        return run_sums(
            splitmix64(lanes + salts), sizes_to_bounds(lane_counts), np.uint64
        )

    def octets(self) -> np.ndarray:
        """Return the big-endian uint64 starting at each byte offset, zero-padded after the last string."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        return np.ndarray(len(self.data), ">u8", padded, strides=(1,))
