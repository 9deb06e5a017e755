"""Text encoding with ``tokenizers``, caching token ids per distinct word where that is safe."""

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aerostrata.llm.frames import to_binary_array, to_bytes_and_bounds

_REMEMBERED_BYTES = 24 << 20
_WORDS_PER_CALL = 100
_PUNCTUATION = ".,;:!?"
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# Runs of Latin, Greek and Cyrillic letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωА-я]+$"
# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onward.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.arange(256, dtype="<u2")
_BYTE_TO_UNICODE[_UNPRINTABLE] = 0x100 + np.arange(len(_UNPRINTABLE))
# This byte never occurs in valid UTF-8, so no BPE merge can involve it.
_SEPARATOR = b"\xff"


class TextEncoder:
    """A caching equivalent of ``Tokenizer.encode(text, add_special_tokens=False)`` for full texts.

    ``by_words`` must be the result of :func:`is_plain_byte_bpe`. Such a tokenizer never merges a
    word with the following space or punctuation, so texts are split there and the pieces are
    cached. With any other tokenizer, each text is encoded without splitting.
    """

    def __init__(self, tokenizer_json: str, by_words: bool):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        self._by_words = by_words
        self._pieces = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_bounds = to_bytes_and_bounds(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_words:
            is_boundary[_word_ends(data)] = True
        is_boundary[text_bounds] = True
        piece_bounds = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_bounds).dictionary_encode()
        ids, byte_bounds = to_bytes_and_bounds(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            ids.view("<u4"),
            byte_bounds[np.searchsorted(piece_bounds, text_bounds)] // 4,
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``pieces`` as packed 32-bit integers."""
        while self._pieces.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache: pieces seen first are most likely to be frequent.
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        piece_indices = pc.index_in(self._pieces, pieces)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices.drop_null()] = np.flatnonzero(
            piece_indices.is_valid()
        )

        misses = np.flatnonzero(cache_indices < 0)
        is_word = pc.match_substring_regex(
            pieces.take(misses).cast(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        is_word = is_word.to_numpy(zero_copy_only=False) & self._by_words
        words = pieces.take(misses[is_word])
        others = pieces.take(misses[~is_word])
        cache_indices[np.append(misses[is_word], misses[~is_word])] = len(
            self._pieces
        ) + np.arange(len(misses))
        self._pieces = pa.concat_arrays([self._pieces, words, others])
        self._ids = pa.concat_arrays(
            [self._ids, self._merge(words), self._encode_each(others)]
        )
        return self._ids.take(cache_indices)

    def _merge(self, words: pa.Array) -> pa.Array:
        """Batch-encode words that need no pre-tokenization, applying only the BPE merges."""
        if not len(words):
            return words
        join_args = (pa.scalar(value, words.type) for value in (b"", _SEPARATOR))
        data, bounds = to_bytes_and_bounds(
            pc.binary_join_element_wise(words, *join_args)
        )
        mapped_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
        starts = bounds[:-1:_WORDS_PER_CALL].tolist()
        batches = (
            [mapped_text[start:end]] for start, end in zip(starts, [*starts[1:], None])
        )
        ids = np.concatenate(
            [
                np.array(self._merger.encode_batch_fast(batch)[0].ids, "<u4")
                for batch in batches
            ]
        )
        is_separator = ids == self._merger.token_to_id(_SEPARATOR.decode("latin-1"))
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return to_binary_array(ids[~is_separator], np.append(0, ends))

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        texts = [piece.decode() for piece in pieces.to_pylist()]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [np.array(enc.ids, "<u4").tobytes() for enc in encodings], pieces.type
        )


def is_plain_byte_bpe(tokenizer_json: str) -> bool:
    """Return whether a tokenizer consists only of a byte-level pre-tokenizer and BPE merges."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    separator = _SEPARATOR.decode("latin-1")

    def prevents_word_splitting(token: dict) -> bool:
        content = token["content"]
        spans_boundary = any(char.isspace() or char in _PUNCTUATION for char in content)
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return spans_boundary or is_context_sensitive or content.isalpha()

    return (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(map(prevents_word_splitting, config.get("added_tokens", ())))
        and [token for token in model["vocab"] if separator in token] == [separator]
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return offsets of spaces and line feeds after non-whitespace, and punctuation after a-z."""
    spaces = np.flatnonzero((data[2:] == 0x20) | (data[2:] == 0x0A)) + 2
    last = data[spaces - 1]
    second_last = data[spaces - 2]
    spaces = spaces[
        (last > 0x20) & ~((last >= 0x80) & np.isin(second_last, _WIDE_SPACE_BYTES))
    ]
    is_punctuation = np.logical_or.reduce(
        [data[1:] == byte for byte in _PUNCTUATION.encode()]
    )
    is_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    return np.append(spaces, np.flatnonzero(is_punctuation & is_letter) + 1)
