"""Vectorised tokenisation of text batches, with span features encoded as 64-bit hashes.

A token is an alphanumeric run including its internal punctuation, an obfuscated separator such as
``[at]``, or any other single character. Its *exact shape* uses ``a`` for a lowercase run, ``A`` for
an uppercase run and ``9`` for each digit; its *shape* also collapses each digit run to one ``9``.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from aerostrata.llm.frames import sizes_to_bounds, segment_sums
from aerostrata.llm.words import splitmix64

MAX_ENTITY_TOKENS = 8
_OBFUSCATED_SEPARATOR = re.compile(r"\[(?:at|dot)]")
# One or two of these between letters or digits do not end a token.
_JOINERS = "._%+@:/-"
# Unlisted symbols map to the "?" class, and "\0" marks the boundary between two texts.
_CHARACTER_CLASSES = f"aA9{_JOINERS},;!()[]<>\"'=#$&*|?\0 "
_DIGIT, _POINT, _BORDER, _SPACE = map(_CHARACTER_CLASSES.index, "9.\0 ")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Chunk overlap: a word that no feature looks back past, plus the lookahead a span there needs.
_SPLIT_PATTERN = re.compile(
    rf"(?<=\s)(?=[^\W_])(?:\S++\s++){{{MAX_ENTITY_TOKENS + 1}}}"
)


class TextChunk(NamedTuple):
    """A chunk of text ``number`` at ``offset``, with full context for spans starting in ``own``."""

    number: int
    offset: int
    text: str
    own: range


class TokenBatch:
    """Concatenated texts, with a boundary token before each and boundary padding after the last.

    Token ``i`` covers the code points ``starts[i]:ends[i]``. Text ``n`` begins at the code point
    ``offsets[n]``, and ``bounds[n]:bounds[n + 1]`` covers its tokens and trailing boundary token.
    """

    def __init__(self, texts: Sequence[str]):
        joined = " ".join(["", *texts]) + " " * 3 * MAX_ENTITY_TOKENS
        self.offsets = sizes_to_bounds([len(text) + 1 for text in texts]) + 1
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        classes = _map_code_points(code_points, _classify_character, np.uint8)
        classes[self.offsets - 1] = classes[self.offsets[-1] :] = _BORDER

        is_continuation = _token_continuation_mask(classes, joined)
        non_space = classes != _SPACE
        is_start = non_space & ~is_continuation
        self.starts = np.flatnonzero(is_start)
        self.ends = np.flatnonzero(non_space & ~np.roll(is_continuation, -1)) + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self._gaps = (self.starts > np.roll(self.ends, 1)).astype(np.uint64)
        self._endings = classes[self.ends - 1]
        self._marks = np.bitwise_or.reduceat(
            non_space.astype(np.uint32) << classes, self.starts
        )

        is_digit = classes == _DIGIT
        is_run_start = is_start | non_space & (classes != np.roll(classes, 1))
        self._shapes = _token_hashes(
            classes, is_start, is_run_start | non_space & (classes > _DIGIT)
        )
        self._exact = _token_hashes(
            classes, is_start, is_run_start | non_space & (classes >= _DIGIT)
        )
        lowercased = _map_code_points(
            code_points, lambda character: ord(character.lower()[0]), np.uint32
        )
        token_hashes = _token_hashes(lowercased, is_start, non_space)
        is_word = self._marks < 1 << _DIGIT
        self._words = np.where(is_word, token_hashes, self._shapes)
        # Forward-fill each cue word across any punctuation that follows it.
        resets_cue = (self._endings <= _DIGIT) | (self._endings == _BORDER)
        cue_indices = np.maximum.accumulate(np.arange(len(self.starts)) * resets_cue)
        self._cues = (token_hashes * is_word)[cue_indices]

        digit_counts = segment_sums(is_digit, np.append(self.starts, len(code_points)))
        self._digit_bounds = sizes_to_bounds(digit_counts)
        self._luhn_sums = _luhn_sums(
            _map_code_points(code_points[is_digit], int, np.uint8)
        )
        self._is_ip = np.zeros(len(self.starts), bool)
        for token in np.flatnonzero(self._marks == 1 << _DIGIT | 1 << _POINT):
            self._is_ip[token] = is_ip_address(
                joined[self.starts[token] : self.ends[token]]
            )
        self._identities = self._exact + self._gaps + token_hashes * (digit_counts > 0)

    def opening_features(self, first_tokens: np.ndarray) -> np.ndarray:
        """Return span-start features: the first token, the previous token and the cue word."""
        shapes = self._shapes[first_tokens]
        left_context = (self._shapes[first_tokens - 1], self._gaps[first_tokens])
        return _hash_features(
            0, (shapes,), left_context, (self._cues[first_tokens - 1], shapes)
        )

    def closing_features(self, last_tokens: np.ndarray) -> np.ndarray:
        """Return span-end features: the last word and its right context."""
        right_context = (
            self._endings[last_tokens],
            self._gaps[last_tokens + 1],
            self._shapes[last_tokens + 1],
        )
        return _hash_features(1, (self._words[last_tokens],), right_context)

    def inner_features(self, first_tokens: np.ndarray, width: int) -> np.ndarray:
        """Return whole-span features: shapes, character classes, digit count and checksum."""
        exact_shape = self._exact[first_tokens]
        shape = self._shapes[first_tokens]
        class_mask = self._marks[first_tokens]
        for tokens in first_tokens + np.arange(1, width)[:, None]:
            gaps = self._gaps[tokens]
            exact_shape = exact_shape * _HASH_MULTIPLIER + self._exact[tokens] + gaps
            shape = shape * _HASH_MULTIPLIER + self._shapes[tokens] + gaps
            class_mask = class_mask | self._marks[tokens] | gaps << np.uint64(_SPACE)
        low = self._digit_bounds[first_tokens]
        high = self._digit_bounds[first_tokens + width]
        n_digits = np.minimum(high - low, 24)
        luhn_sum = self._luhn_sums[high % 2, high] - self._luhn_sums[high % 2, low]
        is_card = (n_digits >= 13) & (n_digits <= 19) & (luhn_sum % 10 == 0)
        is_card_or_ip = is_card | self._is_ip[first_tokens] & (width == 1)
        digit_features = (n_digits, is_card_or_ip, class_mask % (1 << _DIGIT) > 0)
        return _hash_features(
            2,
            (exact_shape,),
            (shape,),
            (shape, is_card_or_ip),
            digit_features,
            (class_mask,),
        )

    def longer_keys(self, keys: np.ndarray, first_token: int) -> np.ndarray:
        """Extend consecutive spans' keys by one token. Equal keys imply equal inner features."""
        return (
            keys * _HASH_MULTIPLIER
            + self._identities[first_token : first_token + len(keys)]
        )

    def within_one_text(self, first_tokens: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the spans that contain no boundary token."""
        tokens = first_tokens + np.arange(width)[:, None]
        return (self._endings[tokens] != _BORDER).all(axis=0)


def iter_chunk_batches(
    texts: Sequence[str], batch_chars: int
) -> Iterator[list[TextChunk]]:
    """Yield batches of about ``batch_chars`` characters, splitting long texts between words."""
    batch, n_chars = [], 0
    for text_index, text in enumerate(texts):
        for chunk in _pieces(text_index, text, batch_chars):
            batch.append(chunk)
            n_chars += len(chunk.text) + 1
            if n_chars >= batch_chars:
                yield batch
                batch, n_chars = [], 0
    yield batch


def passes_luhn(digits: str) -> bool:
    """Return whether a string of digits ends in a valid Luhn check digit."""
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def is_ip_address(text: str) -> bool:
    """Return whether ``text`` is a dotted-decimal IPv4 address; leading zeros are allowed."""
    octets = text.split(".")
    return len(octets) == 4 and all(
        octet.isascii() and octet.isdigit() and int(octet.lstrip("0")[:4] or 0) <= 255
        for octet in octets
    )


def _pieces(text_index: int, text: str, chunk_size: int) -> Iterator[TextChunk]:
    offset = owned_start = 0
    while overlap := _SPLIT_PATTERN.search(text, offset + chunk_size):
        yield TextChunk(
            text_index,
            offset,
            text[offset : overlap.end()],
            range(owned_start, overlap.start() + 1),
        )
        offset = overlap.start()
        owned_start = overlap.start() + 1
    yield TextChunk(text_index, offset, text[offset:], range(owned_start, len(text)))


def _classify_character(character: str) -> int:
    if character.isalnum():
        character = (
            "9" if character.isdecimal() else "A" if character.isupper() else "a"
        )
    elif character.isspace():
        character = " "
    elif character not in _CHARACTER_CLASSES[:_BORDER]:
        character = "?"
    return _CHARACTER_CLASSES.index(character)


def _map_code_points(
    code_points: np.ndarray, function: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map code points through ``function``, which is called once for each distinct character."""
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), dtype)
    distinct = np.flatnonzero(counts)
    lookup[distinct] = [function(chr(code_point)) for code_point in distinct]
    return lookup[code_points]


def _token_continuation_mask(classes: np.ndarray, text: str) -> np.ndarray:
    """Return a mask of the characters that continue the previous character's token."""
    is_alnum = classes <= _DIGIT
    is_joiner = ~is_alnum & (classes <= _DIGIT + len(_JOINERS))
    after_alnum = is_joiner & np.roll(is_alnum, 1)
    before_alnum = is_joiner & np.roll(is_alnum, -1)
    joiner_pair = after_alnum & np.roll(before_alnum, -1)
    in_token = (
        is_alnum | after_alnum & before_alnum | joiner_pair | np.roll(joiner_pair, 1)
    )
    is_continuation = in_token & np.roll(in_token, 1)
    for separator in _OBFUSCATED_SEPARATOR.finditer(text):
        is_continuation[separator.start() + 1 : separator.end()] = True
    return is_continuation


def _token_hashes(
    values: np.ndarray, is_start: np.ndarray, selected: np.ndarray
) -> np.ndarray:
    """Hash the ``values`` of each token's ``selected`` characters, which must include its first."""
    selected = np.flatnonzero(selected)
    starts = np.flatnonzero(is_start[selected])
    positions = np.arange(len(selected)) - np.repeat(
        starts, np.diff(starts, append=len(selected))
    )
    return np.add.reduceat(splitmix64(positions << 32 | values[selected]), starts)


def _luhn_sums(digits: np.ndarray) -> np.ndarray:
    """Return two rows of Luhn prefix sums, for spans that end at even and at odd offsets."""
    doubled = 2 * digits - 9 * (digits > 4)
    is_odd = np.arange(len(digits)) % 2
    return np.stack(
        [
            sizes_to_bounds(np.where(is_odd == parity, doubled, digits))
            for parity in (0, 1)
        ]
    )


def _hash_features(namespace: int, *templates: Sequence[np.ndarray]) -> np.ndarray:
    """Hash each feature template into one row, seeded so that templates never share a feature."""
    rows = np.empty((len(templates), len(templates[0][0])), np.uint64)
    rows[:] = splitmix64(namespace << 8 | np.arange(len(templates)))[:, None]
    for row, parts in zip(rows, templates):
        for part in parts:
            row += part.astype(np.uint64)
            row *= _HASH_MULTIPLIER
    return rows
