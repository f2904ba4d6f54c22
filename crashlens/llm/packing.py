"""Packing documents into token sequences along a space-filling curve.

Each text becomes a vector of hashed character triples, projected to three
dimensions.  The Hilbert curve through that space gives the document's key;
documents range-sorted by it have alike neighbours, and neighbours share
sequences.  Each task packs its stretch of the curve on its own.  What is
left at its end is cut into sequences whose lengths are powers of two, which
need no padding, so no count has to be carried from task to task.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crashlens.llm.prefix_trie import text_slices

#: Buckets of character triples, dimensions of the curve, and bits of each coordinate.
BUCKETS, DIMENSIONS, BITS = 4096, 3, 20
#: Pieces whose ids a worker keeps: half of them are the latest, half those before.
KEPT_PIECES = 500_000
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places of the points, whose coordinates are whole numbers of ``bits`` bits, on the Hilbert curve.

    Follows the curve from the coarsest cells to the finest: in each, the
    coordinates are mirrored or swapped into the cell's own orientation, and
    the Gray code of their top bits is undone."""
    x = points.astype(np.int64).T.copy()
    dimensions = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        below = level - 1
        for i in range(dimensions):
            mirrored = (x[i] & level) != 0
            swapped = np.where(mirrored, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(mirrored, below, swapped)
            x[i] ^= swapped
        level >>= 1
    for i in range(1, dimensions):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] & (1 << bit), (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(dimensions):
            key = key << 1 | x[i] >> bit & 1
    return key


def _directions() -> np.ndarray:
    directions = np.random.default_rng(20).standard_normal((BUCKETS, DIMENSIONS))
    return directions / np.linalg.norm(directions, axis=0)


def text_point(text: str, directions: np.ndarray) -> np.ndarray:
    """The projected vector of a text, as whole coordinates.  An empty text lies in the middle."""
    letters = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    triples = letters[:-2] | letters[1:-1] << 8 | letters[2:] << 16
    shares = np.sqrt(np.bincount(triples * np.uint32(0x9E3779B1) >> 20, minlength=BUCKETS) / max(1, len(triples)))
    middle = 1 << (BITS - 1)
    return np.clip(shares @ directions * middle + middle, 0, 2 * middle - 1).astype(np.int64)


def curve_key(text: Column) -> Column:
    """The text's place on the Hilbert curve, as a long."""

    @F.arrow_udf("long")
    def key(texts: pa.Array) -> pa.Array:
        directions = _directions()
        points = np.array([text_point(text.as_py() or "", directions) for text in texts]).reshape(-1, DIMENSIONS)
        return pa.array(hilbert_keys(points), pa.int64())

    return key(text)


class ByteTokenizer:
    """Token ids of whole texts from a byte-level tokenizer file.

    This kind of tokenizer cuts a text before each space that stands alone,
    so the pieces between such spaces are encoded once and kept."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        spaced = [number for token, number in self.tokenizer.get_vocab().items() if token.startswith("Ġ")]
        self.starts = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.starts[spaced] = True
        self.kept: dict[str, bytes | None] = {}
        self.before: dict[str, bytes | None] = {}

    def whole(self, text: str) -> bytes:
        return self._ids(text).tobytes()

    def _ids(self, text: str) -> np.ndarray:
        """Encoding a batch of one spares the places of tokens in the text, which nothing here needs."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, pieces: set[str]) -> None:
        """Makes ``kept`` hold all the pieces.  Those that come up again outlast those that don't."""
        if len(self.kept) > KEPT_PIECES // 2:
            self.kept, self.before = {}, self.kept
        new = []
        for piece in pieces:
            if piece not in self.kept:
                if piece in self.before:
                    self.kept[piece] = self.before[piece]
                elif not piece or piece[0].isspace() or piece[-1].isspace():
                    self.kept[piece] = None  # its space doesn't stand alone
                else:
                    new.append(piece)
        for i in range(0, len(new), 2000):
            some = new[i : i + 2000]
            ids = self._ids(" " + " ".join(some))
            cuts = [*np.flatnonzero(self.starts[ids]).tolist(), len(ids)]
            stored = ids.tobytes()
            for piece, (a, b) in zip(some, pairwise(cuts), strict=True):
                self.kept[piece] = stored[4 * a : 4 * b]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as 32-bit integers."""
        cut = [None if any(map(text.__contains__, self.special)) else text.split(" ") for text in texts]
        different: set[str] = set()
        for pieces in cut:
            different.update(pieces[1:] if pieces else ())
        self._learn(different)
        for text, pieces in zip(texts, cut, strict=True):
            if pieces is None or pieces[0][-1:].isspace():
                yield self.whole(text)
                continue
            try:
                rest = b"".join(map(self.kept.__getitem__, pieces[1:]))
            except TypeError:  # a piece without ids of its own
                yield self.whole(text)
            else:
                yield self.whole(pieces[0]) + rest


_tokenizers: dict[str, ByteTokenizer] = {}


def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, made once in each process."""
    if path not in _tokenizers:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        _tokenizers[path] = ByteTokenizer(path)
    return _tokenizers[path]


def pack_streams(documents: Iterable[tuple[int, np.ndarray]], first: int, length: int = 1024) -> Iterator[tuple]:
    """Pieces of the documents' ids, in sequences numbered from ``first``.

    All sequences are full but the last few, whose lengths are powers of two."""
    waiting: list[tuple[int, int, np.ndarray, int]] = []
    held, sequence = 0, first

    def close(size: int) -> Iterator[tuple]:
        """Takes a sequence of ``size`` ids from those that wait."""
        nonlocal held, sequence
        at = 0
        while at < size:
            doc_id, start, ids, total = waiting[0]
            part = ids[: size - at]
            yield doc_id, start, len(part), zlib.crc32(part.tobytes()), total, sequence, at
            if len(part) == len(ids):
                waiting.pop(0)
            else:
                waiting[0] = doc_id, start + len(part), ids[len(part) :], total
            at += len(part)
        held -= size
        sequence += 1

    for doc_id, ids in documents:
        waiting.append((doc_id, 0, ids, len(ids)))
        held += len(ids)
        while held >= length:
            yield from close(length)
    while held:
        yield from close(1 << (held.bit_length() - 1))


def pack_documents(documents: DataFrame, tokenizer_path: str, length: int = 1024, separator: int = 0) -> DataFrame:
    """One row for each piece of a document in a sequence of at most ``length`` tokens.

    A document is its token ids and then ``separator``.  ``start`` is the
    piece's place in it and ``offset`` its place in the sequence;
    ``sequence_id`` is unique, not gapless.  ``length`` must be a power of two.
    A null text is empty, so its document is the separator alone.  Repeated rows
    are packed as documents of their own; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = byte_tokenizer(tokenizer_path), np.array([separator], "<u4").tobytes()

        def streams() -> Iterator[tuple[int, np.ndarray]]:
            for batch in batches:
                doc_ids = iter(batch.column("doc_id").to_pylist())
                for some in text_slices(text.as_py() for text in batch.column("text")):
                    for ids in tokenizer.encode(some):
                        yield next(doc_ids), np.frombuffer(ids + end, "<u4")

        schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])
        rows = []
        for row in pack_streams(streams(), TaskContext.get().partitionId() << 33, length):
            rows.append(row)
            if len(rows) == 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], schema=schema)

    along = documents.select(F.col("doc_id").cast("long"), "text", curve_key(F.col("text")).alias("_key"))
    along = along.repartitionByRange("_key", "doc_id").sortWithinPartitions("_key", "doc_id")
    return along.select("doc_id", "text").mapInArrow(pack, _PIECES)
