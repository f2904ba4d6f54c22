"""Token operators against the tokenizer libraries themselves."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from crashlens.llm import packing
from crashlens.llm.packing import hilbert_keys, pack_documents
from crashlens.llm.prefix_trie import encoding_digests
from crashlens.llm.token_counts import token_counts

# Texts made up for these tests: special strings, odd spaces, mixed scripts, repeats and a very long word.
TEXTS = [
    None, "", "  ", "a", "The cat sat on the mat. The CAT sat!", "don't I'LL we're 12 345", "x<|endoftext|> y <|startoftext|><|endoftext|>",
    "</w> \x1c \x1d b\x85c\xa0d", "ΑΣ ΟΔΥΣΣΕΥΣ İstanbul", "日本語のテキスト 한국어 ไทย हिन्दी", " lead  two \n three\t ", "aaaa" * 5000, "été été",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "other") for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "again"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_counts_and_encodings(documents):
    library = Tokenizer.from_file(path("word_bpe_49k.json"))
    counts = {row["doc_id"]: row for row in token_counts(documents, path("word_bpe_49k.json"), limit=100).collect()}
    digests = {row["doc_id"]: row for row in encoding_digests(documents, path("word_bpe_49k.json")).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (counts[i]["n_tokens"], counts[i]["over_limit"], counts[i]["n_bytes"]) == (len(ids), len(ids) > 100, len((text or "").encode()))
        decoded = library.decode(ids, skip_special_tokens=False)
        assert digests[i][1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()), text


def test_packing_holds_every_token_once(documents):
    library = Tokenizer.from_file(path("byte_bpe_50k.json"))
    rows = pack_documents(documents.where("doc_id <> 4"), path("byte_bpe_50k.json"), length=64).collect()
    sequences, pieces = {}, {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        pieces.setdefault(row["doc_id"], []).append(row)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64 and at & (at - 1) == 0
    for i, text in enumerate(TEXTS):
        if i != 4:
            ids, at = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
            for row in sorted(pieces[i], key=lambda row: row["start"]):
                assert (row["start"], row["doc_tokens"]) == (at, len(ids))
                assert row["ids_crc32"] == zlib.crc32(ids[at : at + row["length"]].tobytes())
                at += row["length"]
            assert at == len(ids)


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1).max() == 1


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(empty, path("word_bpe_49k.json")).count() == 0
    assert encoding_digests(empty, path("word_bpe_49k.json")).count() == 0
    assert pack_documents(empty, path("byte_bpe_50k.json")).count() == 0


def test_frequent_pieces_are_encoded_once(monkeypatch):
    monkeypatch.setattr(packing, "KEPT_PIECES", 20)
    tokenizer, library = packing.ByteTokenizer(path("byte_bpe_50k.json")), Tokenizer.from_file(path("byte_bpe_50k.json"))
    encoded, ids_of = [], tokenizer._ids
    monkeypatch.setattr(tokenizer, "_ids", lambda text: encoded.extend(text.split(" ")) or ids_of(text))
    for i in range(50):
        text = f"A often {i}x {i}y {i}z often"  # words made up for this test
        assert [*tokenizer.encode([text])] == [np.array(library.encode(text).ids, "<u4").tobytes()]
        assert len(tokenizer.kept) + len(tokenizer.before) < 30
    assert encoded.count("often") == 1
