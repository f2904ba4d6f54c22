"""A training corpus from raw documents, in five stages.

The classifier and the quality rules reject documents, near duplicates are
reduced to one document each, personal data get pseudonyms, and the rest is
packed into token sequences.  Each stage's result is written as Parquet and read
by the next, so a failure costs one stage at most.

    python -c "import corpus_pipeline as c, pyspark.sql as s; c.run(s.SparkSession.builder.getOrCreate(), '/data/corpus').show()"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import jobs
from crashlens.llm.line_quality import clean_documents
from crashlens.llm.packing import pack_documents
from crashlens.llm.pseudonyms import pseudonymised
from crashlens.llm.quality_model import fit, quality_score
from crashlens.llm.similar_texts import distinct_documents
from crashlens.llm.stored import stored_table

#: Documents whose score is lower are rejected.
LEAST_SCORE = 0.7


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier takes for good ones, learnt from the folder's labels and documents."""
    model = fit(jobs.table(spark, sf_dir, "documents"), jobs.table(spark, sf_dir, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= LEAST_SCORE)


def apply_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return distinct_documents(spark, docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The same documents with pseudonyms for personal data."""
    return pseudonymised(docs, jobs.pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents in token sequences."""
    return pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the last one's result."""
    docs = jobs.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored_table(spark, stage(spark, docs, sf_dir))
    return docs
