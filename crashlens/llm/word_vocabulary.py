"""A lower-casing word vocabulary of byte-pair merges, read from a tokenizer's JSON file.

Text is split at white space, brought to NFC and lower case, and cut into
words: letters, single digits, or runs of other signs.  A word's symbols are
its UTF-8 bytes, and the last symbol carries an end mark.  The strings of
special tokens stand for themselves wherever they occur in a text.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Stands for the vocabulary's own end-of-word suffix; no byte is written this way.
END = "\n"
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_PIECE = regex.compile(r"\S+")
#: str.split() also splits at these, which are no white space.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
#: str.lower() picks the sigma's form by its place in the word; a vocabulary has one form.
_ONE_SIGMA = str.maketrans("Σ", "σ")
#: From here on, releases of Unicode differ in what is a letter, so the tokenizer's own rules decide.
_RECENT = "\u0530"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordVocabulary:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.suffix = stored["model"]["end_of_word_suffix"]
        inner = self._inner
        self.ids = {inner(token): number for token, number in stored["model"]["vocab"].items()}
        self.ranks = {(inner(a), inner(b)): rank for rank, (a, b) in enumerate(stored["model"]["merges"])}
        self.special = {token["content"]: token["id"] for token in stored["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._letters = {b: letter for b, letter in enumerate(byte_letters())}

    def _inner(self, token: str) -> str:
        return token.removesuffix(self.suffix) + END if token.endswith(self.suffix) else token

    def outer(self, token: str) -> str:
        """The token as the vocabulary file writes it."""
        return token[:-1] + self.suffix if token.endswith(END) else token

    def split_special(self, text: str) -> list[str]:
        """Ordinary text and special strings in turn; a text without any is its only part."""
        if self._special is None or not any(map(text.__contains__, self.special)):
            return [text]
        return self._special.split(text)

    @staticmethod
    def pieces(text: str) -> list[str]:
        """The runs between white space."""
        return _PIECE.findall(text) if any(map(text.__contains__, _SEPARATORS)) else text.split()

    def words(self, piece: str) -> list[str]:
        """A piece's words in the vocabulary's letters, each closed by END."""
        if piece.isascii() and piece.isalpha():
            return [piece.lower() + END]
        if max(piece) >= _RECENT:
            cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(piece))
            return [word + END for word, _ in cut]
        plain = unicodedata.normalize("NFC", piece).translate(_ONE_SIGMA).lower()
        return [word.encode().decode("latin-1").translate(self._letters) + END for word in _WORD.findall(plain)]


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> WordVocabulary:
    """The vocabulary of ``path``, read once in each process."""
    return WordVocabulary(path)
