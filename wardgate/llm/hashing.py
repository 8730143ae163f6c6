"""Vectorised 64-bit hashing of words and shingles for batches of texts.

Variable-length lists are stored as a flat array of values plus an array of list sizes.
"""

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def list_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flat array."""
    return np.cumsum(sizes) - sizes


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each value in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - list_offsets(sizes), sizes) + np.arange(sizes.sum())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased before hashing.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]).lower(), np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = (
        mix64(uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    blocks = (
        uint64_view[starts[word_idx] + offsets]
        & _BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(mix64(blocks) + offsets.astype(np.uint64)))

    text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def shingle_sets(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> list[np.ndarray]:
    """Return each text's sorted, distinct ``width``-word shingle hashes. A shorter non-empty text has one shingle."""
    starts = list_offsets(word_counts + width)
    padded = np.zeros(word_counts.sum() + width * (len(word_counts) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hashes
    shingles = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        shingles = shingles * _HASH_MULTIPLIER + padded[offset : offset + len(shingles)]
    shingles = mix64(shingles)
    ends = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    return [
        sorted_unique(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
