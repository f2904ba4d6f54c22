"""Ready-made jobs over a folder of text tables.

Each function takes a session and the folder that holds the tables as
``<folder>/<table>.parquet``, works on the whole table, and returns its result
as a DataFrame.  The environment variable TOKENIZER_DIR names the folder of
tokenizer files, which every machine of the cluster must have.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.conversations import rendered_conversations
from crashlens.llm.line_quality import judged_documents
from crashlens.llm.main_text import page_texts
from crashlens.llm.nearest_vectors import nearest_vectors
from crashlens.llm.packing import pack_documents
from crashlens.llm.prefix_trie import encoding_digests
from crashlens.llm.pseudonyms import pseudonymised_texts
from crashlens.llm.quality_model import scored_documents
from crashlens.llm.ranked_search import ranked_documents
from crashlens.llm.similar_texts import similar_texts
from crashlens.llm.token_counts import token_counts
from crashlens.llm.toxicity import toxic_documents


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the session's setting crashlens.pseudonym.key, which links pseudonyms across runs, or else a new one."""
    return spark.conf.get("crashlens.pseudonym.key", None) or secrets.token_hex(32)


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Maximal logged conversations, rendered for training."""
    return rendered_conversations(table(spark, folder, "conversations"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens along the Hilbert curve."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and the verdict of the quality rules."""
    return judged_documents(table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_texts(table(spark, folder, "pages"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return similar_texts(spark, table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likelihood of being marked as good."""
    return scored_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's tokens, and whether they are more than 2048."""
    return token_counts(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text with pseudonyms for personal data."""
    return pseudonymised_texts(table(spark, folder, "documents"), pseudonym_key(spark))


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return encoding_digests(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to each vector whose id is divisible by 20."""
    return nearest_vectors(table(spark, folder, "embeddings"), F.col("id") % 20 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likelihood of being toxic, by a lexicon learnt from the labels."""
    return toxic_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, as a benchmark passage in a corpus would."""
    return ranked_documents(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
