"""Token ids of whole texts with a tokenizer file, cached by word."""

from __future__ import annotations

import struct
import unicodedata

from tokenizers import Tokenizer

# Punctuation that may be cut off the end of a word before encoding it: none of it takes
# part in a contraction or a special token.
CLOSING = ".,;:!?*$%&#)"
MAX_CACHED_WORDS = 200_000
MAX_CACHED_CHARS = 64


def ends_alphanumeric(word: str) -> bool:
    """Whether a word ends in a letter or digit once it is normalised and lower-cased.

    Some letters then end in a combining mark, which joins the punctuation after it.
    """
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", word[-1]).lower())[-1].isalnum()


class WordEncoder(dict):
    """Maps a blank-separated word to its ids as little-endian 32-bit bytes.

    It serves lower-casing word-level BPE vocabularies whose pre-tokenizer never joins text
    across white space. Then a text's ids are those of its words, in order, and a word that
    returns is looked up instead of encoded again. The cache is emptied when it is full.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = [t.id for t in self.tokenizer.model.tokenize(word.lower())]
            data = struct.pack(f"<{len(ids)}I", *ids)
        else:
            head = word.rstrip(CLOSING)
            if head and len(head) < len(word) and ends_alphanumeric(head):
                data = self[head] + self[word[len(head):]]
            else:
                ids = self.tokenizer.encode(word, add_special_tokens=False).ids
                data = struct.pack(f"<{len(ids)}I", *ids)
        if len(word) <= MAX_CACHED_CHARS:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = data
        return data

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_encoders: dict[int, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder of this process for one tokenizer; its cache serves all later tasks."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]
