"""Encode texts as token ids, packed as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from roomledger.llm.batches import text_slices

ID_BYTES = 4
# Bytes of text to encode per call, and the size above which the word cache shared between calls is cleared.
TEXT_BYTES = 2**22
CACHE_BYTES = 2**23
WORDS_PER_CALL = 256

# A plain word consists of Latin letters, which no normalizer recomposes, and optional trailing punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?#$%&*"
# Detects tokenizers that preserve case or whitespace, or use context across word boundaries.
_PROBE_TEXT = " The  the,\tÉtude straße?!\r\nIt's 1984 (é)... 東京 \N{COMBINING ACUTE ACCENT}x y unfathomableness "


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    return np.asarray(ids, "<u4").tobytes()


class _EncodingCache:
    """Caches token ids by text, so that only unseen texts need to be encoded."""

    def __init__(self):
        self._texts = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())

    def ids_of(
        self, texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        n_cached = len(self._texts) if self._texts.nbytes <= CACHE_BYTES else 0
        dict_encoded = pa.concat_arrays(
            [self._texts[:n_cached], texts]
        ).dictionary_encode()
        self._texts = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids[:n_cached], encode(self._texts[n_cached:])]
        )
        return self._ids.take(dict_encoded.indices[n_cached:])


class Encoder:
    """Encodes an array of texts as token ids using a tokenizer's JSON definition, without adding special tokens.

    A tokenizer that lowercases and drops whitespace gives a word the same ids regardless of context.
    It then runs in ``word_by_word`` mode, which encodes each distinct word once and is several times faster.
    """

    def __init__(self, tokenizer_json: str):
        # Each task has one core, so extra threads would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._seen_letters = _EncodingCache()
        self._seen_others = _EncodingCache()
        self.word_by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self._model_alone = Tokenizer(self._tokenizer.model)
            self._model_alone.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
            byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False)
            self._symbols = {
                ord(letter): byte_level.pre_tokenize_str(letter)[0][0]
                for letter in _LETTERS
            }
            probe = pa.array([_PROBE_TEXT])
            has_all_letters = all(
                symbol[-1] + suffix in vocabulary for symbol in self._symbols.values()
            )
            self.word_by_word = has_all_letters and self._by_words(
                probe
            ) == self._whole(probe)
        if self.word_by_word:
            # Disable the model's own cache: it sees each word only once, and the cache would outlive the task.
            self._tokenizer.model._resize_cache(0)

    def __call__(self, texts: pa.Array) -> pa.Array:
        return self._by_words(texts) if self.word_by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        chunks = (
            encode(texts[rows].to_pylist(), add_special_tokens=False)
            for rows in text_slices(texts)
        )
        return pa.array(
            [ids_to_bytes(encoding.ids) for chunk in chunks for encoding in chunk],
            pa.binary(),
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")

    def _words(self, words: pa.Array) -> pa.Array:
        """Encode words, splitting plain words into letters and punctuation so that variants share cache entries."""
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        is_plain = pc.equal(pc.ascii_trim(suffixes, _PUNCTUATION), "")
        letters = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, _PUNCTUATION)), ""
        )
        remainder_ids = self._seen_others.ids_of(
            pc.if_else(is_plain, suffixes, words), self._whole
        )
        return pc.binary_join_element_wise(
            self._seen_letters.ids_of(letters, self._letters), remainder_ids, b""
        )

    def _letters(self, words: pa.Array) -> pa.Array:
        """Encode lowercase alphabetic words in batches, skipping the expensive preprocessing they do not need."""
        starts = range(0, len(words), WORDS_PER_CALL)
        lines = (
            " ".join(words[start : start + WORDS_PER_CALL].to_pylist()).translate(
                self._symbols
            )
            for start in starts
        )
        encoded = (self._model_alone.encode_batch_fast([line])[0].ids for line in lines)
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        word_ends = np.concatenate([[0], np.flatnonzero(self._ends_word[ids]) + 1])
        n_nonempty_before = np.concatenate(
            [[0], np.cumsum(pc.binary_length(words).to_numpy() > 0)]
        )
        offsets = (ID_BYTES * word_ends[n_nonempty_before]).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )
