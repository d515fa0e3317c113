"""Helpers for selecting operator input columns and joining annotations back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace: space, plus tab through carriage return.
WHITESPACE = " \t\n\v\f\r"


def sanitized_text() -> Column:
    """Return ``text`` with null replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.hash(sanitized_text()).alias("text_hash")


def select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), sanitized_text())


def select_texts_with_id(documents: DataFrame) -> DataFrame:
    """Select texts with a non-null id, since annotations reference documents by id."""
    return select_texts(documents).where(F.col("doc_id").isNotNull())


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def select_with_replacements(
    df: DataFrame, columns: list[str], **replacements: Column
) -> DataFrame:
    """Select ``columns`` in order, substituting any expressions given in ``replacements``."""
    return df.select(
        [replacements.get(name, quoted_column(name)).alias(name) for name in columns]
    )


def join_annotations(
    df: DataFrame, annotations_df: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join wide rows to narrow annotations with a shuffle hash join to avoid sorting the wide side.

    Annotations grow with the corpus, so they are never broadcast and the plan is the same at any
    scale. Each task builds a hash table of its partition's annotations, which are much smaller than
    its texts.
    """
    return df.join(annotations_df.hint("shuffle_hash"), on, how)


def with_annotations(
    df: DataFrame, annotations_df: DataFrame, *on: str
) -> tuple[DataFrame, Column]:
    """Left-join annotations as a struct; return the result and that column (null if unmatched)."""
    name = unique_column_name(df, "findings")
    nested = annotations_df.select(
        *on, F.struct(*annotations_df.drop(*on).columns).alias(name)
    )
    return join_annotations(df, nested, list(on), "left"), F.col(name)


def with_text_annotations(
    documents: DataFrame, annotations_df: DataFrame
) -> tuple[DataFrame, Column]:
    """Apply :func:`with_annotations` to text positions, joining on ``doc_id`` and ``text_hash``."""
    name = unique_column_name(documents, "text_hash")
    hashed = documents.withColumn(name, text_hash())
    return with_annotations(
        hashed, annotations_df.withColumnRenamed("text_hash", name), "doc_id", name
    )


def exclude_documents(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded_ids``."""
    filtered = join_annotations(
        documents, excluded_ids.select("doc_id"), "doc_id", "left_anti"
    )
    return select_with_replacements(filtered, documents.columns)
