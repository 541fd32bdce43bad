"""Corpus preprocessing pipeline: language filtering, line and document deduplication, decontamination, BPE.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All stages except the last preserve the input columns. See the
operators in ``freightflow.llm`` for the handling of null, empty and very long texts, null and duplicate
ids, empty tables and extra columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when, xxhash64

from freightflow.llm.bpe import Tokenizer, decode_tokens, encode_texts
from freightflow.llm.corpus import keep, read_corpus, text_or_empty
from freightflow.llm.decontamination import drop_contaminated
from freightflow.llm.language import drop_unknown_languages, train_language_filters
from freightflow.llm.line_dedup import dedup_lines
from freightflow.llm.simhash import drop_near_duplicates


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language filters on labelled documents; drop texts that are null, have no letters or match no language."""
    return drop_unknown_languages(docs, train_language_filters(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines and update ``n_chars`` for modified documents.

    Documents left blank by deduplication are dropped. Those already null or blank pass through unchanged.
    """
    deduped_df = dedup_lines(docs.select("doc_id", "text", struct("*").alias("row")))
    is_unchanged = size("removed_lines") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length)
        )
    return (
        deduped_df.where(is_unchanged | col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id. Texts without words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, ``token_ids`` (no tokens for null text), token count and round-trip check."""
    tokenizer = Tokenizer.from_file()
    texts_df = docs.select(
        "doc_id", "text", xxhash64(text_or_empty()).alias("expected")
    )
    return decode_tokens(encode_texts(texts_df, tokenizer), tokenizer).selectExpr(
        "doc_id",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "xxhash64(decoded) = expected AS round_trip_ok",
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir)).frame
    return docs
