"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. Every stage except
the last preserves its input columns.

The first stage drops null texts and texts with no letters. The third drops rows with a null id and
deduplicates by id. Nulls in other columns are allowed, extra columns pass through regardless of
their names, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.cli import main
from covermill.llm.corpus import (
    WHITESPACE,
    select_with_replacements,
    unique_column_name,
)
from covermill.llm.decontamination import remove_contaminated
from covermill.llm.language_id import fit_language_filters, filter_identified_languages
from covermill.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from covermill.llm.near_duplicates import remove_near_duplicates
from covermill.llm.packing import pack_documents
from covermill.llm.queries import END_ID, PACKING_TOKENIZER
from covermill.llm.tokens import DocumentEncoder, tokenizer_path
from covermill.sources.scratch import resolve_output_dir
from covermill.sources.tables import scan_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language filters on the labelled documents and drop texts that match no language."""
    return filter_identified_languages(docs, fit_language_filters(docs))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents and drop documents this leaves blank."""
    dropped_col = unique_column_name(docs, "dropped")
    deduped = apply_keep_bitmaps(docs, build_keep_bitmaps(docs), dropped_col)
    is_unchanged = F.col(dropped_col) == 0
    filtered = deduped.where(is_unchanged | F.col("text").rlike(f"[^{WHITESPACE}]"))
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return select_with_replacements(filtered, docs.columns, n_chars=n_chars)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (five-word shingles, 0.8 similarity)."""
    return remove_near_duplicates(docs, threshold=0.8, shingle_words=5)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return remove_contaminated(docs, scan_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them as segments of 4,096-token sequences."""
    encoder = DocumentEncoder.load(spark, tokenizer_path(PACKING_TOKENIZER), END_ID)
    return pack_documents(docs, encoder).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output under its stage name."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = scan_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_root}/{name}")
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
