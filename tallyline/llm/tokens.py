"""Encoding batches of texts with a published tokenizer, inside a task."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

_MAX_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 2048
_SPACING_PROBE = " Two  words,\tthen\r\nmore:\n\n3 4 's .\x0b.\x0c! "


class TextEncoder:
    """Gives exactly the tokenizer's ids, without added special tokens.

    A tokenizer that discards white space encodes a word the same way wherever it stands. Each distinct word is
    then encoded once, and remembered while there is room, which is several times faster than encoding the texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids_of(_SPACING_PROBE) == b"".join(
            map(self._ids_of, _SPACING_PROBE.split())
        )
        self._known_words = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text, as consecutive ``ID_TYPE`` values."""
        if not self._by_word:
            return [self._ids_of(text.as_py()) for text in texts]
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        coded = words.flatten().dictionary_encode()
        ids = pa.ListArray.from_arrays(
            words.offsets, self._ids_of_words(coded.dictionary).take(coded.indices)
        )
        return pc.binary_join(ids, pa.scalar(b"", pa.large_binary())).to_pylist()

    def _ids_of(self, text: str) -> bytes:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        ).tobytes()

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        places = pc.index_in(words, self._known_words).fill_null(-1).to_numpy().copy()
        is_new = places < 0
        new_words = words.filter(is_new)
        places[is_new] = len(self._known_words) + np.arange(len(new_words))
        calls = [
            new_words[at : at + _WORDS_PER_CALL]
            for at in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._known_ids, *map(self._encode_words, calls)])
        if (
            ids.nbytes + self._known_words.nbytes + new_words.nbytes
            <= _MAX_REMEMBERED_BYTES
        ):
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                ids,
            )
        return ids.take(places)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = (
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)).astype(
                np.int64
            )
            * ID_TYPE.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.array(encoding.ids, ID_TYPE)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(words), buffers)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> TextEncoder:
    """The worker's encoder for a tokenizer's JSON, which keeps its words from one task to the next."""
    return TextEncoder(definition)
