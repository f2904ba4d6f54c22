"""Encoding and decoding with byte-pair merges, over a trie of distinct words.

In a byte-pair encoding, the last token of a prefix follows from the last
tokens of shorter prefixes: it is the only ending token that may stand after
the encoding of what precedes it.  So a depth-first walk over a trie of words
carries one token for each prefix, and words that begin alike share the
work.  Two tokens may stand side by side if no merge across their border
would have come before the merges that made them.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.word_vocabulary import END, WordVocabulary, load_vocabulary

#: Pieces and token pairs that a worker keeps, and characters of text encoded together.
KEPT_PIECES, KEPT_PAIRS, SLICE_LENGTH = 1_200_000, 500_000, 2_000_000


def build_trie(words: Iterable[str]) -> dict:
    """Nested dictionaries by character.  Where only one word goes on, its rest is kept as a string.

    Every word ends with END, so none is the start of another."""
    root: dict = {}
    for word in words:
        node, i = root, 0
        while True:
            letter = word[i]
            below = node.get(letter)
            if below is None:
                node[letter] = word[i + 1 :]
                break
            if isinstance(below, str):
                if below == word[i + 1 :]:
                    break
                below = node[letter] = {below[0]: below[1:]}
            node, i = below, i + 1
    return root


class TrieEncoder:
    def __init__(self, vocabulary: WordVocabulary):
        self.vocabulary = vocabulary
        self._starts = {token[:i] for token in vocabulary.ids for i in range(len(token) + 1)}
        self._made = {a + b: (rank, a, b) for (a, b), rank in vocabulary.ranks.items()}
        self._beside: dict[tuple[str, str], bool] = {}
        self._endings: dict[str, tuple[str, list[tuple[str, int]]]] = {}

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether the border between two adjacent tokens survives all merges."""
        ranks, made, too_late = self.vocabulary.ranks, self._made, len(self.vocabulary.ranks)
        while True:
            across = ranks.get((left, right))
            if across is not None and across < too_late:
                return False
            of_left, of_right = made.get(left), made.get(right)
            if of_left is None and of_right is None:
                return True
            # Take back the later of the two merges.  Equal pairs merge from the left.
            if of_right is None or of_left is not None and of_left[0] > of_right[0]:
                too_late, left = of_left[0], of_left[2]
            else:
                too_late, right = of_right[0] + 1, of_right[1]

    def _read(self, text: str) -> tuple[str, list[tuple[str, int]]]:
        """The longest end of ``text`` that starts a token, and the tokens at its end with their lengths in letters, longest first."""
        if len(self._endings) >= KEPT_PAIRS:
            self._endings.clear()
        start = next(text[i:] for i in range(len(text) + 1) if text[i:] in self._starts)
        closed = text.endswith(END)
        tokens = [(start[i:], len(start) - i - closed) for i in range(len(start) - closed) if start[i:] in self.vocabulary.ids]
        found = self._endings[text] = start, tokens
        return found

    def _last_token(self, tokens: list[tuple[str, int]], last: list[str], depth: int) -> str:
        """Which of ``tokens`` ends the encoding of a prefix of ``depth`` letters; ``last`` has those of shorter prefixes."""
        beside = self._beside
        for token, size in tokens:
            if size == depth:
                return token
            pair = last[depth - size - 1], token
            fits = beside.get(pair)
            if fits is None:
                if len(beside) >= KEPT_PAIRS:
                    beside.clear()
                fits = beside[pair] = self._may_follow(*pair)
            if fits:
                return token
        raise ValueError(f"the vocabulary has no token for letter {depth} of a word")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each distinct word with its tokens."""
        endings, read, last_token = self._endings, self._read, self._last_token
        waiting = [(letter, below, "", "") for letter, below in build_trie(words).items()]
        last: list[str] = []  # the last token of the first 1, 2, ... letters on the path
        while waiting:
            letter, below, prefix, start = waiting.pop()
            depth = len(prefix)
            del last[depth:]
            single = isinstance(below, str)
            prefix += letter + below if single else letter
            for letter in prefix[depth:]:
                start, tokens = endings.get(start + letter) or read(start + letter)
                if letter == END:
                    yield prefix, self._walk_back(last_token(tokens, last, depth), last)
                else:
                    depth += 1
                    last.append(last_token(tokens, last, depth))
            if not single:
                waiting.extend((letter, deeper, prefix, start) for letter, deeper in below.items())

    @staticmethod
    def _walk_back(token: str, last: list[str]) -> list[str]:
        """All tokens of a word, from its last one."""
        tokens, at = [token], len(last) - len(token) + 1
        while at > 0:
            token = last[at - 1]
            tokens.append(token)
            at -= len(token)
        return tokens[::-1]


class TextEncoder:
    """Encodes and decodes texts; pieces already met are kept in a bounded table."""

    def __init__(self, vocabulary: WordVocabulary):
        self.vocabulary, self.trie = vocabulary, TrieEncoder(vocabulary)
        self.ids: dict[str, bytes] = {}
        self.names = {number: vocabulary.outer(token) for token, number in vocabulary.ids.items()}
        self.names |= {number: token for token, number in vocabulary.special.items()}

    def _learn(self, pieces: set[str]) -> None:
        if len(self.ids) >= KEPT_PIECES:
            self.ids.clear()
        cut = {piece: self.vocabulary.words(piece) for piece in pieces if piece not in self.ids}
        found = {word: tokens for word, tokens in self.trie.encode_words({w for words in cut.values() for w in words})}
        numbers = self.vocabulary.ids
        for piece, words in cut.items():
            self.ids[piece] = array("I", [numbers[token] for word in words for token in found[word]]).tobytes()

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text, its ids as 32-bit integers and its decoded form: the tokens, with spaces between."""
        special = self.vocabulary.special
        cut = [[(part, None if part in special else self.vocabulary.pieces(part)) for part in self.vocabulary.split_special(text)] for text in texts]
        self._learn({piece for parts in cut for _, pieces in parts if pieces for piece in pieces})
        for parts in cut:
            ids = b"".join(array("I", [special[part]]).tobytes() if pieces is None else b"".join(map(self.ids.__getitem__, pieces)) for part, pieces in parts)
            yield ids, self.decode(ids)

    def decode(self, ids: bytes) -> str:
        """The names of the tokens with spaces between, as this kind of vocabulary, which has no decoder, reads back."""
        return " ".join(map(self.names.__getitem__, array("I", ids)))


_encoders: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, made once in each process."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(load_vocabulary(path))
    return _encoders[path]


def text_slices(texts: Iterable[str | None], length: int = SLICE_LENGTH) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``length`` characters; a null text is empty."""
    some, size = [], 0
    for text in texts:
        some.append(text or "")
        size += len(some[-1])
        if size >= length:
            yield some
            some, size = [], 0
    if some:
        yield some


def encoded(text: Column, vocabulary_path: str) -> Column:
    """A struct of a text's token ids (binary, little-endian 32-bit) and its decoded form."""

    @F.arrow_udf("struct<ids: binary, decoded: string>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = text_encoder(vocabulary_path)
        both = [x for some in text_slices(t.as_py() for t in texts) for x in encoder.encode(some)]
        return pa.StructArray.from_arrays([pa.array([x[i] for x in both], kind) for i, kind in enumerate((pa.binary(), pa.string()))], ["ids", "decoded"])

    return encode(text)


def encoding_digests(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``documents``.

    Encodes each whole text and decodes it again, and keeps only digests of
    both, which never leave the Python worker as text.  A null text counts as
    empty.  Repeated rows are kept; other columns are ignored.
    """

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        encoder, rows = text_encoder(vocabulary_path), []
        for some in text_slices(t.as_py() for t in texts):
            for ids, decoded in encoder.encode(some):
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
        columns = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True)], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digests("text").alias("_digests")).select("doc_id", "_digests.*")
