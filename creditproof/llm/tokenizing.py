"""Batch encoding of text to token ids."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_WORDS_PER_CALL = 200
_MAX_CACHE_BYTES = 8 * 2**20
_BYTES_PER_PORTION = 2 * 2**20


def default_tokenizer_path() -> str:
    """Return the path of the 50,000-token byte-level BPE vocabulary under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")


class Encoder:
    """A tokenizer that adds no special tokens and encodes each distinct word once when that yields the same ids.

    The first words seen are cached for later batches, as they tend to include the most frequent ones.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = self._token_lengths() if self._splits_at_blanks() else None
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        """Return the token ids of each text as a uint32 array. Texts must not be null."""
        if self._token_bytes is None:
            encodings = (
                self._tokenizer.encode(text.as_py(), add_special_tokens=False)
                for text in texts
            )
            return [np.array(encoding.ids, np.uint32) for encoding in encodings]
        encoded = []
        for chunk in _iter_text_chunks(texts):
            encoded += self._encode_by_words(chunk)
            # Otherwise Arrow's pool holds scratch memory, many times the chunk size, for the lifetime of the worker.
            pa.default_memory_pool().release_unused()
        return encoded

    def _encode_by_words(self, texts: pa.LargeStringArray) -> list[np.ndarray]:
        words, first_word_indices = _split_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return np.split(
            ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices[1:]]
        )

    def _look_up(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        cache_indices = pc.index_in(words, self._known_words)
        uncached_words = words.filter(cache_indices.is_null())
        ids = pa.concat_arrays([self._known_ids, self._encode_words(uncached_words)])
        new_indices = np.arange(len(self._known_ids), len(ids), dtype=np.int32)
        if self._known_words.nbytes < _MAX_CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, uncached_words]),
                ids,
            )
        return ids.take(
            pc.replace_with_mask(cache_indices, cache_indices.is_null(), new_indices)
        )

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode words in batches, concatenating them only where the tokenizer would split them again.

        Token byte lengths are then used to recover the ids of each word.
        """
        data, offsets = _get_string_buffers(words)
        concat_mask = _word_start_mask(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        concat_mask[::_WORDS_PER_CALL] = False
        sequences = _strings_from_buffers(
            data, offsets[np.append(~concat_mask, True)]
        ).to_pylist()
        encoded = (
            self._tokenizer.encode_batch_fast([sequence], add_special_tokens=False)[
                0
            ].ids
            for sequence in sequences
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        token_offsets = (
            self._token_bytes[ids].cumsum().searchsorted(offsets - offsets[0], "right")
        )
        return pa.LargeListArray.from_arrays(token_offsets, ids)

    def _splits_at_blanks(self) -> bool:
        """Return whether tokens cover the text byte for byte and never cross a word boundary."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and all(
                self._tokenizer.token_to_id(byte) is not None
                for byte in ByteLevel.alphabet()
            )
            and all(
                token.content.isascii() and set(token.content).isdisjoint(" \n,.")
                for token in added_tokens
            )
            and not any(token.lstrip or token.rstrip for token in added_tokens)
        )

    def _token_lengths(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        return lengths


def _iter_text_chunks(texts: pa.LargeStringArray) -> Iterator[pa.LargeStringArray]:
    """Yield copies of consecutive texts in chunks of about ``_BYTES_PER_PORTION`` bytes, never splitting a text."""
    _, offsets = _get_string_buffers(texts)
    boundaries = np.flatnonzero(
        np.diff(offsets[:-1] // _BYTES_PER_PORTION, prepend=-1, append=-1)
    )
    return (pa.concat_arrays([texts[start:end]]) for start, end in pairwise(boundaries))


def _split_words(texts: pa.LargeStringArray) -> tuple[pa.LargeStringArray, np.ndarray]:
    """Return a zero-copy array of the words in all texts, and the index of each text's first word."""
    data, offsets = _get_string_buffers(texts)
    is_boundary = _word_start_mask(data)
    is_boundary[: offsets[0]] = False
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _strings_from_buffers(data, word_offsets), word_offsets.searchsorted(
        offsets[:-1]
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a byte-level tokenizer always splits, regardless of context.

    Splits occur before a space or newline that follows a visible ASCII character, before a space that precedes
    one, and between a lowercase letter and a comma or period.
    """
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    previous, current = data[:-2], data[1:-1]
    ends_clause = (
        ((current == ord(",")) | (current == ord(".")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-2] = (
        (current == ord(" ")) & (is_visible[:-2] | is_visible[2:])
        | (current == ord("\n")) & is_visible[:-2]
        | ends_clause
    )
    return mask


def _get_string_buffers(strings: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return np.frombuffer(data_buffer, np.uint8)[: offsets[-1]], offsets


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
