"""Deduplicate boilerplate lines across documents, such as menus, footers and notices.

Only line hashes and positions are sorted. The result for each document is a run-length encoded
bitmap of the lines to keep. The text itself is not shuffled until a bitmap is applied.

Uses only built-in Spark expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from covermill.llm.corpus import (
    WHITESPACE,
    select_texts_with_id,
    select_with_replacements,
    text_hash,
    with_text_annotations,
)
from covermill.operators.joins import HotKeys, slice_count
from covermill.sources.scratch import materialize

# Use two 64-bit hashes, since a single hash would collide among the lines of a large corpus.
_KEY = ["hash", "check"]


def build_keep_bitmaps(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Build a bitmap of the lines to keep for each document that has lines to drop.

    Texts are split on line feeds; a null or empty text is one empty line. A line's key is the line
    with ASCII whitespace trimmed and A-Z lowercased. If a key has at least ``min_length`` code
    points and occurs in at least ``min_documents`` documents, its lines are kept only in the
    document with the largest id. Rows with a null id are ignored. Rows that share an id count as
    one document, but each distinct text gets its own bitmap.

    Returns:
        ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_runs``: the bitmap encoded
        as runs of kept lines, each with a zero-based ``start`` and a ``length``.
    """
    lines = materialize(_hash_lines(select_texts_with_id(documents), min_length))
    dropped_lines = (
        _find_duplicate_lines(lines, min_documents)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.sort_array(F.collect_set("line")).alias("lines"),
        )
    )
    keep_runs = F.zip_with(
        F.array_prepend("lines", -1),
        F.array_append("lines", F.col("n_lines")),
        lambda prev, end: F.struct(
            (prev + 1).alias("start"), (end - prev - 1).alias("length")
        ),
    )
    return dropped_lines.select(
        "doc_id",
        "text_hash",
        "n_lines",
        F.size("lines").alias("n_dropped"),
        F.filter(keep_runs, lambda run: run["length"] > 0).alias("keep_runs"),
    )


def apply_keep_bitmaps(
    documents: DataFrame, bitmaps: DataFrame, dropped_column: str | None = None
) -> DataFrame:
    """Filter each document's lines by its bitmap. Documents without a bitmap are unchanged.

    A bitmap applies only to the text it was built from, so no lines are dropped from a text that
    has since been modified.

    Args:
        dropped_column: Optional output column for the number of lines dropped from each row.
    """
    joined, bitmap = with_text_annotations(documents, materialize(bitmaps))
    # Bind the split to a lambda variable so it is not re-evaluated for every run.
    kept_lines = F.transform(
        F.array(split_lines("text")),
        lambda lines: F.transform(
            bitmap["keep_runs"],
            lambda run: F.slice(lines, run["start"] + 1, run["length"]),
        ),
    )[0]
    text = F.when(bitmap.isNull(), F.col("text")).otherwise(
        F.array_join(F.flatten(kept_lines), "\n")
    )
    replacements = {"text": text}
    if dropped_column:
        replacements[dropped_column] = F.coalesce(bitmap["n_dropped"], F.lit(0)).cast(
            "long"
        )
    return select_with_replacements(
        joined, list(dict.fromkeys([*documents.columns, *replacements])), **replacements
    )


def split_lines(text_column: str) -> Column:
    return F.split(F.coalesce(text_column, F.lit("")), "\n")


def _hash_lines(texts: DataFrame, min_length: int) -> DataFrame:
    lines = texts.select(
        "doc_id", text_hash(), split_lines("text").alias("lines")
    ).select(
        "doc_id",
        "text_hash",
        F.size("lines").alias("n_lines"),
        F.posexplode_outer("lines").alias("line", "text"),
    )
    trimmed = lines.withColumn("text", F.btrim("text", F.lit(WHITESPACE)))
    with_length = trimmed.withColumn("length", F.length("text"))
    # For ASCII text, lower() is equivalent to translate() and much cheaper.
    key = F.when(F.octet_length("text") == F.col("length"), F.lower("text")).otherwise(
        F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    )
    keyed = with_length.where(F.col("length") >= min_length).withColumn("key", key)
    return keyed.select(
        F.xxhash64("key").alias("hash"),
        F.xxhash64(F.lit(1), "key").alias("check"),
        "doc_id",
        "text_hash",
        "line",
        "n_lines",
    )


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return lines found in at least ``min_documents`` documents, except in the top-ranked one.

    Hot keys are salted into slices to spread them across range partitions. Lines ranked after the
    first ``min_documents`` documents of a slice are always duplicates, so only the top few
    documents of each slice need to be re-ranked globally.
    """
    hot_keys = HotKeys(lines, _KEY).slices(_KEY)
    n_slices = slice_count(lines, _KEY, hot_keys)
    salted_key = [*_KEY, "slice"]
    sorted_lines = (
        lines.withColumn("slice", F.pmod(F.hash("doc_id"), n_slices))
        .repartitionByRange(*salted_key)
        .sortWithinPartitions(*salted_key, F.desc("doc_id"), "line")
    )
    ranked = _rank_documents(sorted_lines, salted_key)
    is_duplicate = (F.col("rank") > 1) & (F.col("documents") >= min_documents)
    if not hot_keys:
        return ranked.where(is_duplicate)
    needs_rerank = (n_slices > 1) & (F.col("rank") <= max(min_documents, 1))
    candidates = materialize(ranked.where(is_duplicate | needs_rerank))
    reranked = _rank_documents(candidates.where(needs_rerank), _KEY)
    return candidates.where(~needs_rerank).unionByName(reranked.where(is_duplicate))


def _rank_documents(lines: DataFrame, key_columns: list[str]) -> DataFrame:
    """Add each key's dense ``rank`` by descending id and its distinct ``documents`` count."""
    key_window = Window.partitionBy(*key_columns)
    ranked = lines.withColumn(
        "rank", F.dense_rank().over(key_window.orderBy(F.desc("doc_id")))
    )
    return ranked.withColumn("documents", F.max("rank").over(key_window))
