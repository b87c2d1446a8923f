"""Encode text as token ids using a public tokenizer file."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from wikiframes.llm.arrays import (
    to_binary_column,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from wikiframes.llm.tasks import text_chunks

_REMEMBERED_WORDS = 1 << 20
_BYTES_PER_CALL = 1 << 15

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"pass the path of a tokenizer file, or set TOKENIZER_DIR to the folder that holds {name}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with the ``tokenizers`` library, adding no special tokens except ``end_id`` after each text.

    The tokenizer file is read at construction and serialized with the encoder. Byte-level tokenizers never merge
    across word boundaries, so for those each distinct word is encoded once and stored in a bounded cache.
    """

    def __init__(self, path: str | None, end_id: int):
        if not 0 <= end_id < 1 << 32:
            raise ValueError("end_id must be an unsigned 32-bit integer")
        self._definition = Path(path or tokenizer_file("byte_bpe_50k.json")).read_text(
            encoding="utf-8"
        )
        self._end_id = end_id
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids in the narrowest unsigned dtype, plus per-text offsets. Texts must be non-null."""
        if self._splits_at_words:
            words, word_offsets = _split_at_word_boundaries(texts)
            data, byte_offsets = get_bytes_and_offsets(self._encode_words(words))
            byte_offsets = byte_offsets[word_offsets]
        else:
            data, byte_offsets = get_bytes_and_offsets(self._encode_each(texts))
        offsets = byte_offsets // self._id_type.itemsize
        return np.insert(
            data.view(self._id_type), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _id_type(self) -> np.dtype:
        return np.min_scalar_type(
            max(self._end_id, *self._tokenizer.get_vocab().values())
        )

    @cached_property
    def _splits_at_words(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or any(map(str.isspace, token.content))
                for token in added_tokens
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # On overflow, evict the newer half of the cache, since frequent words tend to be cached first.
        n_cached = (
            len(self._words)
            if len(self._words) <= _REMEMBERED_WORDS
            else _REMEMBERED_WORDS // 2
        )
        encoded = pa.concat_arrays([self._words[:n_cached], words]).dictionary_encode()
        self._word_ids = pa.concat_arrays(
            [
                self._word_ids[:n_cached],
                self._encode_each(encoded.dictionary[n_cached:]),
            ]
        )
        self._words = encoded.dictionary
        return self._word_ids.take(encoded.indices[n_cached:])

    def _encode_each(self, strings: pa.Array) -> pa.Array:
        encoded_chunks = [pa.array([], pa.binary())]
        for chunk in text_chunks(strings, _BYTES_PER_CALL):
            encodings = self._tokenizer.encode_batch_fast(
                strings[chunk].to_pylist(), add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), self._id_type)
            encoded_chunks.append(
                to_binary_column(
                    flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
                )
            )
        return pa.concat_arrays(encoded_chunks)


def _split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space or newline that follows a character known not to be whitespace.

    Returns the segments and each text's offset into them.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_column(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )
