"""Exact encoding of whole texts with a word-level BPE vocabulary.

A text is normalised and cut into words as the vocabulary file says; each word's ids come from
a memo, a compiled lexicon of frequent words, or the vocabulary's merges, in this order.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
from tokenizers import Tokenizer

from ledgerlens.llm.lexicon import Lexicon

#: Words that a process remembers; a full memo starts afresh.
MEMO_WORDS = 600_000

# Up to U+017F every character is stable under NFC, and these are the lower-case letters, the
# numbers and the spaces. U+0130 is left out because its lower case has a combining mark.
_LETTERS = "a-zªµºß-öø-ſ"
_NUMBERS = "0-9²³¹¼-¾"
_SPACES = r"\t-\r \x85\xa0"
_LATIN = re.compile(r"[\x00-įı-ſ]*")
_WORDS = re.compile(
    rf"[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{_NUMBERS}]|[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
)
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]


def default_vocabulary() -> str:
    """The word-level vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's text; it is small and travels to the executors with the job."""
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return file.read()


class _Memo(dict):
    """Word to ids as bytes; a missing word is looked up in the lexicon, then merged."""

    def __init__(self, tokenizer: Tokenizer, lexicon: Lexicon | None):
        self.model = tokenizer.model
        to_symbols = tokenizer.pre_tokenizer[1].pre_tokenize_str
        # Vocabularies spell bytes as printable symbols; this maps the 256 bytes, read as Latin-1.
        # Bytes over 127 are found as the second byte of two-byte characters or as their first.
        self.symbols: dict[int, str] = {}
        for code in [*range(128), *range(128, 2048, 37), *range(128, 192), *range(2048, 0x10FFFF, 997)]:
            if not 0xD800 <= code < 0xE000:
                spelt = "".join(part for part, _ in to_symbols(chr(code)))
                self.symbols.update(zip(chr(code).encode(), spelt, strict=True))
        self.lexicon = lexicon

    def merge(self, word: str) -> bytes:
        spelt = word.encode().decode("latin-1").translate(self.symbols)
        return np.array([token.id for token in self.model.tokenize(spelt)], "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.lexicon.get(word) if self.lexicon else None
        if ids is None:
            ids = self.merge(word)
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[word] = ids
        return ids


class WordEncoder:
    """Encodes and decodes texts; ids are little-endian unsigned 32-bit integers in bytes."""

    def __init__(self, vocabulary: str, lexicon: Lexicon | None = None):
        spec = json.loads(vocabulary)
        steps = [x["type"] for x in spec["normalizer"]["normalizers"]]
        if steps != _NORMALIZERS or spec["decoder"] is not None:
            raise ValueError("only lower-casing word-level vocabularies without a decoder are known")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.memo = _Memo(self.tokenizer, lexicon)
        self.added = {x["content"]: x["id"].to_bytes(4, "little") for x in spec["added_tokens"]}
        self.splitter = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]

    def words(self, text: str) -> list[str]:
        """The words of a text without added tokens, as the vocabulary's rules cut them."""
        if _LATIN.fullmatch(text):
            return _WORDS.findall(text.lower())
        plain = self.tokenizer.normalizer.normalize_str(text)
        return [word for word, _ in self.tokenizer.pre_tokenizer[0].pre_tokenize_str(plain)]

    def encode(self, text: str) -> bytes:
        """The ids of a whole text; added tokens written in the text keep their own ids."""
        if self.splitter and "<" in text and self.splitter.search(text):
            return b"".join(self.added.get(part) or self._plain(part) for part in self.splitter.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.memo.__getitem__, self.words(text)))

    def decode(self, ids: bytes) -> str:
        """The tokens joined by spaces, which is how a vocabulary without a decoder reads back."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


_ENCODERS: dict[tuple[int, str | None], WordEncoder] = {}


def encoder_for(vocabulary: str, lexicon_path: str | None = None) -> WordEncoder:
    """This process's encoder, kept from task to task while the job stays the same."""
    key = (hash(vocabulary), lexicon_path)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(vocabulary, Lexicon.open(lexicon_path) if lexicon_path else None)
    return _ENCODERS[key]
