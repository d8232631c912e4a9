"""Encode batches of texts as token ids with the ``tokenizers`` library."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED_BYTES = 64 << 20
TEXTS_PER_CALL = 256
WORDS_PER_TEXT = 64
RARE_WORD_PLACEHOLDER = "\x01"

_ID_LIST_TYPE = pa.list_(pa.int32())


class TextEncoder:
    """Tokenizes whole texts or, with ``by_word``, tokenizes each distinct word once and caches the result.

    ``by_word`` gives the same ids several times faster, but is only valid for tokenizers that discard whitespace and
    tokenize each word independently.
    """

    def __init__(self, definition: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(definition)
        self._by_word = by_word
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary = max(self._tokenizer.get_vocab().values()) + 1
        self._rare_ids = self._tokenizer.encode(
            RARE_WORD_PLACEHOLDER, add_special_tokens=False
        ).ids
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self._by_word:
            encoded = self._tokenize(texts)
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.values.dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:]],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words in the cache, tokenizing and caching any misses.

        When the cache is full, the most recently added half is evicted, since it holds the rarer words.
        """
        if self._words.nbytes + self._word_ids.nbytes > REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        # Probe with the cached words so that the hash table is built over the smaller set.
        matches = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        word_ids = pa.concat_arrays([self._word_ids, self._tokenize_words(new_words)])
        self._words, self._word_ids = (
            pa.concat_arrays([self._words, new_words]),
            word_ids,
        )
        return word_ids.take(cache_indices)

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in bulk, with ``RARE_WORD_PLACEHOLDER`` after each as a delimiter.

        Falls back to tokenizing words individually if the delimiter's id does not separate them unambiguously.
        """
        delimited = pc.binary_join_element_wise(words, RARE_WORD_PLACEHOLDER, " ")
        bounds = np.append(np.arange(0, len(words), WORDS_PER_TEXT), len(words))
        ids = self._tokenize(
            pc.binary_join(pa.ListArray.from_arrays(bounds, delimited), " ")
        ).values.to_numpy()
        ends = np.flatnonzero(np.isin(ids, self._rare_ids))
        if len(self._rare_ids) != 1 or len(ends) != len(words):
            return self._tokenize(words)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], _ID_LIST_TYPE)]
        for start in range(0, len(texts), TEXTS_PER_CALL):
            batch = texts[start : start + TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
            )
        return pa.concat_arrays(id_arrays)


@lru_cache(maxsize=1)
def worker_encoder(definition: str, by_word: bool) -> TextEncoder:
    """Return the worker process's cached encoder, so that later tasks reuse the loaded tokenizer and its word cache."""
    return TextEncoder(definition, by_word)
