"""Turning texts into token ids with a ``tokenizers`` vocabulary.

Ids are passed around as bytes, each a little-endian unsigned 32-bit number.
"""

import os
from itertools import filterfalse, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# About 40 MB per task. The words that come first are mostly the common ones.
WORD_CACHE_SIZE = 1_000_000

# A word that is a token of its own and is found in hardly any text.
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 256

_WHITE_SPACE_PROBE = pa.array([b" It's 1  2\ta,\nb .\r\n\x0b\x0cend \n"])


def pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


class Encoder:
    """Encodes whole texts, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        return list(map(self._encode_one, _decode_texts(texts)))

    def _encode_one(self, text: str) -> bytes:
        return pack_ids(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )


class WordEncoder(Encoder):
    """Gives the same ids several times faster, by encoding each word only once.

    This holds for tokenizers that split at white space and drop it. Others are refused.
    """

    def __init__(
        self, definition: str, remembered_words: int = WORD_CACHE_SIZE
    ) -> None:
        super().__init__(definition)
        self._capacity = remembered_words
        self._words = self._ids = pa.array([], pa.binary())
        self._separator = self._encode_one(_SEPARATOR)

        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if mark := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            self._ends_word[
                [n for token, n in vocabulary.items() if token.endswith(mark)]
            ] = True

        if self.encode(_WHITE_SPACE_PROBE) != super().encode(_WHITE_SPACE_PROBE):
            raise ValueError(
                "this tokenizer heeds white space, so it cannot encode word by word"
            )

    def encode(self, texts: pa.BinaryArray) -> list[bytes]:
        split = pc.ascii_split_whitespace(texts.view(pa.string()))
        words = split.values.view(pa.binary()).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(split.offsets, ids), b""
        ).to_pylist()

    def _ids_of(self, distinct_words: pa.BinaryArray) -> pa.BinaryArray:
        known = self._ids.take(pc.index_in(distinct_words, self._words))
        new_words = distinct_words.filter(known.is_null())
        new_ids = pa.array(self._encode_words(_decode_texts(new_words)), pa.binary())
        if room := self._capacity - len(self._words):
            self._words = pa.concat_arrays([self._words, new_words[:room]])
            self._ids = pa.concat_arrays([self._ids, new_ids[:room]])
        return pc.replace_with_mask(known, known.is_null(), new_ids)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode many words in one call where the ids can be told apart again, or else singly."""
        encoded = {}
        for select, cut in (
            (filter, self._cut_at_marks),
            (filterfalse, self._cut_at_separator),
        ):
            selected = select(str.isalpha, words)
            while some := list(islice(selected, _WORDS_PER_CALL)):
                if len(ids := cut(some)) != len(some):
                    ids = map(self._encode_one, some)
                encoded.update(zip(some, ids))
        return list(map(encoded.__getitem__, words))

    def _cut_at_marks(self, words: list[str]) -> list[bytes]:
        """Every word of letters has a last token, and mostly no other, that is marked as an end."""
        ids = self._encode_one(" ".join(words))
        ends = (
            np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
        ) * ID_TYPE.itemsize
        return [ids[start:end] for start, end in pairwise([0, *ends.tolist()])]

    def _cut_at_separator(self, words: list[str]) -> list[bytes]:
        if not self._separator:
            return []
        parts = self._encode_one(f" {_SEPARATOR} ".join(words)).split(self._separator)
        return [] if any(len(part) % ID_TYPE.itemsize for part in parts) else parts


def _decode_texts(texts: pa.BinaryArray) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]
