"""Queries that run each operator on a full table in a data directory, with production parameters.

For operators with large outputs, such as texts, token ids or files, the query returns checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.llm.corpus import select_texts
from covermill.llm.decontamination import find_contamination
from covermill.llm.language_id import fit_language_filters, identify_languages
from covermill.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps, split_lines
from covermill.llm.near_duplicates import find_near_duplicates
from covermill.llm.neighbours import nearest_neighbours
from covermill.llm.packing import pack_documents
from covermill.llm.repeated_passages import find_repeated_passages
from covermill.llm.sharding import document_size, write_document_shards
from covermill.llm.token_files import read_token_files, write_token_files
from covermill.llm.tokens import DocumentEncoder, tokenizer_path
from covermill.llm.warc import read_archives, write_archives
from covermill.sources.scratch import resolve_output_dir
from covermill.sources.tables import scan_table

END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
FILE_TOKENIZER = "byte_bpe_50k.json"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passages of 50 words or more that occur in multiple documents."""
    documents = scan_table(spark, data_dir, "documents")
    return find_repeated_passages(documents, min_words=50).drop("text_hash")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, verbatim or with different parameters."""
    documents, benchmark = (
        scan_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a third of the documents from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    documents = scan_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, fit_language_filters(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and list the pieces."""
    encoder = DocumentEncoder.load(
        spark, tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    return pack_documents(scan_table(spark, data_dir, "documents"), encoder).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to eight shards balanced by byte size, and list their locations."""
    path = f"{resolve_output_dir(spark, output_dir)}/shards"
    return write_document_shards(
        scan_table(spark, data_dir, "documents"), path, shards=8
    ).select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC archives, and read back the record metadata."""
    path = f"{resolve_output_dir(spark, output_dir)}/archives"
    write_archives(scan_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path, with_payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents as bit-packed token files, and read back a summary per document."""
    encoder = DocumentEncoder.load(
        spark, tokenizer_path(FILE_TOKENIZER, tokenizer_dir), END_ID
    )
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_token_files(scan_table(spark, data_dir, "documents"), path, encoder)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of those whose id is divisible by 20."""
    embeddings = scan_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 20 == 0), k=20
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop long lines shared by three or more documents, and summarise the result per document."""
    texts = select_texts(scan_table(spark, data_dir, "documents"))
    with_line_counts = texts.withColumn(
        "n_lines", F.size(split_lines("text")).cast("long")
    )
    return apply_keep_bitmaps(
        with_line_counts, build_keep_bitmaps(texts), "n_dropped"
    ).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a similarity of at least 0.85."""
    return find_near_duplicates(
        scan_table(spark, data_dir, "documents"), threshold=0.85
    )
