"""Queries that run each corpus operator with production settings on a data directory's tables.

For operators that produce long texts or arrays, the query reports their sizes and digests, which
are enough to audit a run or compare two runs.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm import (
    bpe,
    decontamination,
    html_extraction,
    jaccard,
    language,
    pii,
    repeats,
    sharding,
    toxicity,
    toxicity_training,
    vector_search,
)
from wardline.llm.pii_examples import generate_synthetic_examples
from wardline.llm.vocabulary import read_vocabulary
from wardline.sources.extracts import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
NUM_SHARDS = 24
ID_BYTES = 8
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
VECTOR_SCALE = 1024
QUERY_ID_STEP = 100

# DuckDB equivalent of `page_main_text` for pages with one <article> containing only block elements.
ARTICLE_ELEMENT_TEXT_SQL = r"""
SELECT page_id, url, text, length(text) AS n_chars
FROM (
    SELECT
        page_id,
        url,
        regexp_extract(coalesce(html, ''), '(?s)<article>(.*)</article>', 1)
            .regexp_replace('\s+', ' ', 'g')
            .regexp_replace('( ?<[^>]*> ?)+', chr(10), 'g')
            .trim(chr(10))
            .replace('&quot;', '"')
            .replace('&amp;', '&') AS text
    FROM pages
)
"""


def held_out() -> Column:
    """Return a predicate for the 25% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def resolve_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of `TOKENIZER_FILE` in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return os.path.join(tokenizer_dir, TOKENIZER_FILE)


def train_production_tagger(spark: SparkSession, data_dir: str) -> toxicity.Tagger:
    """Train the toxicity tagger on the labeled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return toxicity_training.train(read_table(spark, data_dir, "documents"), labels)


def train_production_pii_model(spark: SparkSession) -> pii.PiiModel:
    """Train the PII model on synthetic examples, since no table has PII annotations."""
    return pii.fit(generate_synthetic_examples(spark))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; report its token count and a digest of each result."""
    docs = read_table(spark, data_dir, "documents")
    ids_as_text = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.round_trip(docs, read_vocabulary(resolve_tokenizer_path())).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_as_text, 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic span offsets."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score(docs, train_production_tagger(spark, data_dir)).select(
        "doc_id",
        held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        _serialize_spans(F.col("toxicity.spans"), "start", "end").alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    text = F.coalesce("text", F.lit(""))
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + ID_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, NUM_SHARDS).select(
        *manifest.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.compute_shard_id("doc_id", NUM_SHARDS + 1).alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's `certain` PII spans, and all spans to redact."""
    docs_with_pii = pii.find_pii(
        read_table(spark, data_dir, "documents"), train_production_pii_model(spark)
    )
    certain_spans = F.filter("pii", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return docs_with_pii.select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in COUNTED_PII_KINDS),
        F.sha2(_serialize_spans(certain_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _serialize_spans(F.col("pii"), "kind", "start", "end").alias("spans"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by quantized inner product for every 100th embedding."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(VECTOR_SCALE * value))

    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", F.transform("embedding", quantize).alias("vector")
    )
    query_vectors = vectors.where(F.col("vec_id") % QUERY_ID_STEP == 0).toDF(
        "query_id", "vector"
    )
    return vector_search.search(
        vector_search.build_index(vectors), query_vectors, skip_own_id=True
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, and a digest of the remainder."""
    num_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and maximum containment."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count("*").alias("items"), F.max("containment").alias("most")
    )
    return docs.join(leak_stats, "doc_id", "left").select(
        "doc_id",
        leak_stats["items"].isNotNull().alias("contaminated"),
        F.zeroifnull(leak_stats["items"]).alias("n_items"),
        F.zeroifnull(leak_stats["most"]).alias("containment"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the smallest `doc_id` in its near-duplicate group."""
    return jaccard.find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it is rejected for low similarity."""
    docs = read_table(spark, data_dir, "documents")
    return language.identify_language(
        docs, language.fit(docs.where(~held_out()))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("cosine").alias("score"),
        (F.col("language") == language.UNDETERMINED).alias("rejected"),
    )


def _serialize_spans(spans: Column, *fields: str) -> Column:
    """Serialize spans to a comma-separated string, joining each span's fields with colons."""
    serialized = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(serialized, ",")
