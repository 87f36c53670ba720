"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the
label and benchmark tables. No stage truncates text, and empty input produces empty output. Stages
read only ``doc_id`` and ``text``; the filters pass other columns through unchanged, regardless of
their names and values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from plumbline.llm.bpe import encode_text
from plumbline.llm.decontamination import drop_contaminated
from plumbline.llm.jobs import (
    load_corpus_table,
    load_tokenizer,
    train_quality,
    train_toxicity,
)
from plumbline.llm.near_duplicates import drop_near_duplicates
from plumbline.llm.quality import drop_low_quality
from plumbline.llm.toxicity import drop_toxic
from plumbline.sources.scratch import as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, null and blank texts. Rows are scored independently, even duplicates."""
    model, _ = train_quality(spark, sf_dir)
    return drop_low_quality(docs, model)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Rows are scored independently; rows without text are kept."""
    return drop_toxic(docs, train_toxicity(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap).

    Texts without words are all kept. Duplicate rows are kept once; rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage, and rows with a null id.

    Null texts, empty texts and duplicate rows are kept.
    """
    return drop_contaminated(docs, load_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, verified by round-trip decoding, and its token count.

    Null or empty text produces no tokens.
    """
    token_ids = encode_text("text", load_tokenizer(), verify=True)
    encoded = docs.select("doc_id", token_ids.alias("token_ids"))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs
