"""Encode text as packed token ids, with a fast path for tokenizers that work word by word."""

import re
import struct
from collections.abc import Sequence

from tokenizers import Tokenizer

MAX_CACHED_WORDS = 750_000

# struct format characters for unsigned integers, keyed by size in bytes.
ID_FORMATS = {2: "H", 4: "I"}

# The Latin, Greek and Cyrillic letters.
LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]

# Matches added tokens that cannot occur inside an alphabetic word or be split on whitespace.
SPECIAL_TOKEN_PATTERN = re.compile(r"[<\[]\S+")

# The fast path is used only if its output matches the tokenizer's on this text.
PROBE_TEXT = " One  two,\tthree. .\n\n4\v5\f's\r\nÉté?! ΟΔΟΣ straße: " + "".join(
    LETTERS
)


class Encoder:
    """Encodes text as token ids, packed as little-endian unsigned integers of ``id_bytes`` each."""

    def __init__(self, tokenizer: Tokenizer, id_bytes: int) -> None:
        self.tokenizer = tokenizer
        self._format = ID_FORMATS[id_bytes]

    def encode(self, text: bytes) -> bytes:
        """Return the packed token ids of a text, without adding special tokens."""
        encoding = self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return self.as_bytes(encoding.ids)

    def as_bytes(self, ids: Sequence[int]) -> bytes:
        """Pack token ids into their binary storage format."""
        return struct.pack(f"<{len(ids)}{self._format}", *ids)

    def fastest(self) -> "Encoder | _WordIds":
        """Return an equivalent encoder, with a per-word cache if the tokenizer drops whitespace."""
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        preprocessors = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if None not in preprocessors and all(
            map(SPECIAL_TOKEN_PATTERN.fullmatch, added_tokens)
        ):
            cached_encoder = _WordIdCache(self)
            if cached_encoder.encode(PROBE_TEXT.encode()) == self.encode(
                PROBE_TEXT.encode()
            ):
                return cached_encoder
        return self


class _WordIdCache(dict):
    """A bounded cache that maps words to their packed token ids.

    A tokenizer spends most of its time tracking offsets, which are not needed here. Alphabetic
    words are therefore normalized and pre-tokenized with a per-letter lookup table, then passed
    directly to the tokenizer's model.
    """

    def __init__(self, encoder: Encoder) -> None:
        tokenizer = encoder.tokenizer
        self._encoder = encoder
        self._model = tokenizer.model
        self._spellings = {}
        for letter in LETTERS:
            normalized = tokenizer.normalizer.normalize_str(letter)
            if (
                len(pre_tokens := tokenizer.pre_tokenizer.pre_tokenize_str(normalized))
                == 1
            ):
                self._spellings[ord(letter)] = pre_tokens[0][0]
        self._plain = re.compile(
            f"([{''.join(map(chr, self._spellings))}]+)([.,;:!?]*)"
        )

    def encode(self, text: bytes) -> bytes:
        """Return the packed token ids of a text, encoding it word by word."""
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if not (word_match := self._plain.fullmatch(word.decode(errors="replace"))):
            ids = self._encoder.encode(word)
        elif punctuation_len := len(word_match[2]):
            ids = self[word[:-punctuation_len]] + self[word[-punctuation_len:]]
        else:
            tokens = self._model.tokenize(word_match[1].translate(self._spellings))
            ids = self._encoder.as_bytes([token.id for token in tokens])
        if len(self) < MAX_CACHED_WORDS and len(word) <= 32:
            self[word] = ids
        return ids
