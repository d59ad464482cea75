"""Pipeline that cleans raw documents and tokenizes them for training.

Toxicity filtering runs first so that deduplication never keeps a toxic document as the
representative of its group. Deduplication and decontamination run before redaction alters the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import bpe, decontamination, jaccard, pii, queries, toxicity
from wardline.llm.vocabulary import read_vocabulary
from wardline.sources.extracts import read_table
from wardline.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Rows with null or empty text are kept."""
    return toxicity.drop_toxic(docs, queries.train_production_tagger(spark, data_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest `doc_id` per near-duplicate group. Rows with no words or no id are kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with no words or no id are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with type placeholders and recompute `n_chars`. Null text stays null."""
    redacted_df = pii.redact(docs, queries.train_production_pii_model(spark))
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `decoded_text`. Null or empty text yields no tokens."""
    encoded_df = bpe.round_trip(docs, read_vocabulary(queries.resolve_tokenizer_path()))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result so it survives executor loss."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
