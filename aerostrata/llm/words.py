"""Vectorized word splitting, hashing and counting for batches of texts."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from aerostrata.llm.frames import (
    to_binary_array,
    to_bytes_and_bounds,
    bounds_to_segment_ids,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def build_byte_table(*patterns: str) -> bytes:
    """Map each byte to the 1-based index of the first matching pattern, or 0 if none matches."""
    matchers = [re.compile(pattern.encode()).fullmatch for pattern in patterns]
    return bytes(
        next(
            (
                index
                for index, matcher in enumerate(matchers, 1)
                if matcher(bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NOT_SPACE = build_byte_table(WORD_PATTERN)
# A non-ASCII character is counted once, by its leading byte, as a lowercase letter.
CHARACTER_KINDS = {
    "small": r"[a-z\xC0-\xFF]",
    "capital": "[A-Z]",
    "digit": "[0-9]",
    "symbol": "[#*$%&|<>]",
    "exclamation": "[!?]",
    "pause": "[.,;:]",
    "other": r"[^\x20\x09-\x0D\x80-\xBF]",
}
_KIND_OF_BYTE = build_byte_table(*CHARACTER_KINDS.values())


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words, where text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> "Words":
        """Split texts into maximal runs of the bytes that ``word_bytes`` maps to 1."""
        data, text_bounds = to_bytes_and_bounds(texts)
        starts, ends, bounds = find_word_boundaries(data, text_bounds, word_bytes)
        offsets = np.append(np.column_stack([starts, ends]), len(data))
        words = (
            to_binary_array(data, offsets)
            .take(np.arange(0, 2 * len(starts), 2))
            .dictionary_encode()
        )
        return cls(words.dictionary, words.indices.to_numpy(), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, deterministic across tasks."""
        vocab_hashes = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def windows(self, width: int, keep_short: bool = False) -> tuple[np.ndarray, ...]:
        """Return the hash, text index and word offset of every sliding window of ``width`` words.

        With ``keep_short``, a non-empty text shorter than ``width`` is treated as a single window.
        """
        counts = self.counts
        window_counts = np.maximum(counts - width + 1, (counts > 0) & keep_short)
        # Zero-pad each text so that its windows do not cross into the next one.
        padded_starts = self.bounds[:-1] + width * np.arange(len(counts))
        padded = np.zeros(len(self.codes) + width * (len(counts) + 1), np.uint64)
        padded[concat_ranges(padded_starts, counts)] = self.hashes()
        hashes = combine_hashes(
            [padded[shift : shift - width] for shift in range(width)]
        )
        text_indices = np.repeat(np.arange(len(counts)), window_counts)
        positions = concat_ranges(padded_starts, window_counts)
        return hashes[positions], text_indices, positions - padded_starts[text_indices]

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by a window that repeats within the same text."""
        hashes, text_indices, offsets = self.windows(width)
        keys = hashes + splitmix64(text_indices)
        order = np.argsort(keys)
        ties = np.flatnonzero(np.diff(keys[order]) == 0)
        starts = self.bounds[text_indices] + offsets
        start_flags = np.zeros(len(self.codes) + width, np.int32)
        start_flags[starts[order[ties]] + width] = start_flags[
            starts[order[ties + 1]] + width
        ] = 1
        prefix_sums = np.cumsum(start_flags)
        return prefix_sums[width:] > prefix_sums[:-width]


def find_word_boundaries(
    data: np.ndarray, text_bounds: np.ndarray, word_bytes: bytes = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word, and the word bounds of each text."""
    in_word = np.frombuffer(data.tobytes().translate(word_bytes), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    return (
        starts,
        np.flatnonzero(in_word > continues_word[1:]) + 1,
        np.searchsorted(starts, text_bounds),
    )


def count_characters(texts: pa.Array) -> np.ndarray:
    """Count each text's characters by ``CHARACTER_KINDS``, which cover all but whitespace."""
    data, bounds = to_bytes_and_bounds(texts)
    kinds = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)
    n_kinds = len(CHARACTER_KINDS) + 1
    bin_indices = np.repeat(np.arange(len(texts)) * n_kinds, np.diff(bounds))
    bin_indices += kinds
    return np.bincount(bin_indices, minlength=len(texts) * n_kinds).reshape(
        -1, n_kinds
    )[:, 1:]


def count_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return text index, value and count for each text's distinct 32-bit ``values``, sorted."""
    keys = bounds_to_segment_ids(bounds) << 32 | values.astype(np.int64)
    unique_keys, counts = np.unique(keys, return_counts=True)
    return unique_keys >> 32, unique_keys & 0xFFFFFFFF, counts


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ values >> np.uint64(31)


def combine_hashes(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine hash arrays of the same shape element-wise into an order-sensitive hash."""
    combined = np.zeros_like(arrays[0])
    for hashes, multiplier in zip(
        arrays, splitmix64(np.arange(len(arrays))) | np.uint64(1)
    ):
        combined += hashes * multiplier
    return splitmix64(combined)
