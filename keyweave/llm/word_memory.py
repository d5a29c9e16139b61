"""A word-level tokenization cache that avoids re-encoding repeated words.

A tokenizer spends microseconds on every word, and about 90% of words are repeats. Their token ids
are stored in a fixed-size, direct-mapped cache, with one vectorized lookup per text segment.
Full keys are compared, so a hash collision costs time but never changes a token id.
"""

from collections.abc import Callable, Sequence

import numpy as np

from keyweave.llm.text import iter_text_segments

# A slot takes 32 bytes and a token id 4, so a worker holds at most 192 MB. The cache is cleared when the id buffer is full.
SLOT_BITS = 22
REMEMBERED_IDS = 2**24
# Longer words bypass the cache and are encoded each time.
KEY_BYTES = 24
# Delimits uncached words so that they can be encoded in batches.
SEPARATOR = b" ~ "
WORDS_PER_CALL = 128


class WordEncodingCache:
    """Per-word cache for ``encode``, which must discard whitespace and never emit a token that spans it."""

    def __init__(self, encode: Callable[[bytes], np.ndarray]):
        self._encode = encode
        self._separator = encode(SEPARATOR)
        self._key_masks = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * 255).view(
            np.int64
        )
        self._multipliers = (
            np.random.default_rng(0).integers(2**63, size=KEY_BYTES // 8) | 1
        )
        # Each slot holds a key and a packed entry: (offset of the word's tokens in ``_ids``) * 2**32 + token count.
        self._slots = np.zeros((2**SLOT_BITS, KEY_BYTES // 8 + 1), np.int64)
        self._ids = np.empty(REMEMBERED_IDS, "<u4")
        self._used = 0

    def encode_all(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        ids = []
        counts = [[0]]
        starts = []
        segment_offset = 0
        for segment in iter_text_segments(b" ".join(texts) + b" "):
            word_starts, entries = self._look_up(segment)
            counts.append(entries & 0xFFFFFFFF)
            base_offsets = np.repeat(
                (entries >> 32) - np.cumsum(counts[-1]) + counts[-1], counts[-1]
            )
            ids.append(self._ids.take(base_offsets + np.arange(len(base_offsets))))
            starts.append(word_starts + segment_offset)
            segment_offset += len(segment)
        first_word_indices = np.searchsorted(
            np.concatenate(starts), np.cumsum([len(text) + 1 for text in texts[:-1]])
        )
        return np.split(
            np.concatenate(ids), np.cumsum(np.concatenate(counts))[first_word_indices]
        )

    def _look_up(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and cache entry of each word in ``text``, encoding any cache misses."""
        if self._used + len(text) > REMEMBERED_IDS:
            self._slots[:], self._used = 0, 0
        data = np.frombuffer(text + b" " * KEY_BYTES, np.uint8)
        starts, ends = (
            np.flatnonzero(np.diff((data == 32) | (data - 9 <= 4), prepend=True))
            .reshape(-1, 2)
            .T
        )
        # XOR maps the space byte to zero. Words never contain spaces, so keys can safely be zero-padded.
        windows = np.ndarray(len(text), f"V{KEY_BYTES}", data ^ 32, strides=(1,))
        masks = self._key_masks.take(ends - starts, axis=0, mode="clip")
        keys = windows[starts].view(np.int64).reshape(masks.shape) & masks
        slot_indices = ((keys ^ keys >> 29) @ self._multipliers) >> (64 - SLOT_BITS)

        slots = self._slots.take(slot_indices, axis=0)
        is_long = ends - starts > KEY_BYTES
        misses = np.flatnonzero(
            np.logical_or.reduce([is_long, *map(np.not_equal, slots.T, keys.T)])
        )
        words = [
            text[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        slots[misses] = np.column_stack([keys[misses], self._add(words)])
        cacheable = misses[~is_long[misses]]
        self._slots[slot_indices[cacheable]] = slots[cacheable]
        return starts, slots[:, -1]

    def _add(self, words: list[bytes]) -> np.ndarray:
        """Encode words, store their token ids, and return their cache entries."""
        unique_words = list(dict.fromkeys(words))
        entries = []
        for start in range(0, len(unique_words), WORDS_PER_CALL):
            ids, counts = self._encode_each(
                unique_words[start : start + WORDS_PER_CALL]
            )
            if self._used + len(ids) > len(self._ids):
                self._ids = np.resize(self._ids, 2 * (self._used + len(ids)))
            self._ids[self._used : self._used + len(ids)] = ids
            entries += (self._used + np.cumsum(counts) - counts << 32 | counts).tolist()
            self._used += len(ids)
        return np.fromiter(
            map(dict(zip(unique_words, entries)).get, words), np.int64, len(words)
        )

    def _encode_each(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word."""
        if len(self._separator) == 1:
            ids = self._encode(SEPARATOR.join(words))
            separator_positions = np.flatnonzero(ids == self._separator)
            # A word containing the separator adds extra matches; fall back to per-word encoding in that case.
            if len(separator_positions) == len(words) - 1:
                return (
                    ids[ids != self._separator],
                    np.diff(separator_positions, prepend=-1, append=len(ids)) - 1,
                )
        ids_per_word = [self._encode(word) for word in words]
        return np.concatenate(ids_per_word), np.array(
            [len(ids) for ids in ids_per_word]
        )
