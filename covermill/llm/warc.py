"""Read and write WARC archives, deduplicating payloads with revisit records.

Only headers are grouped by payload digest, with partial aggregation before the shuffle, so even a
payload shared by a third of all pages does not cause skew.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermill.llm import warc_records
from covermill.llm.corpus import join_annotations
from covermill.llm.file_sets import (
    FileSet,
    attempt_file_names,
    commit_manifest,
    read_manifest,
    repartition_manifest,
)
from covermill.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    chunk_batches,
    map_batches,
)
from covermill.operators.joins import lookup_join
from covermill.sources.scratch import materialize

RESPONSE, REVISIT = "response", "revisit"

_HEADER_BYTES = 512
_RECORD_SCHEMA = """
    page_id long, url string, record_type string, record_id string, refers_to_record string,
    payload_digest string, payload_bytes long, payload binary
"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    written_at: datetime | None = None,
    min_payload_bytes: int = 0,
    max_file_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory.

    Among pages with the same payload, the one with the largest ID is written as a response and the
    rest as revisits of it. Null HTML becomes an empty payload, and a missing URL is replaced with a
    URN. A page without an ID is written as a response and is never referenced. Duplicate rows
    produce duplicate records.

    Args:
        written_at: Timestamp of the records. Defaults to the current time.
        min_payload_bytes: Payloads smaller than this are not deduplicated.
        max_file_bytes: File size at which a task rolls over to a new archive.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    can_deduplicate = F.col("page_id").isNotNull() & (
        F.length("payload") >= min_payload_bytes
    )
    revisits = _find_revisits(
        materialize(payloads.where(can_deduplicate).drop("payload"))
    )

    date = (
        (written_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_archives,
        FileSet.at(pages.sparkSession, output_dir),
        date,
        max_file_bytes,
    )
    records = join_annotations(payloads, revisits, ["page_id", "digest"], "left")
    commit_manifest(
        map_batches(records, write, "file string, records long, bytes long"), output_dir
    )


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read pages from a directory of archives, resolving each revisit to its response.

    Payloads are verified against their digests. Corrupt data or a revisit whose response is missing
    fails the query.

    Returns:
        One row per record: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the response's
        page ID for a revisit), ``payload_digest``, ``payload_bytes`` and, optionally, ``payload``.
    """
    files = repartition_manifest(read_manifest(spark, input_dir).select("file"))
    read = partial(_read_archives, FileSet.at(spark, input_dir), with_payloads)
    records = materialize(map_batches(files, read, _RECORD_SCHEMA))
    payload_cols = ["payload_bytes", "payload"] if with_payloads else ["payload_bytes"]
    header_cols = ["page_id", "url", "record_type"]

    responses = records.where(F.col("record_type") == RESPONSE)
    revisits = records.where(F.col("record_type") == REVISIT).select(
        *header_cols, "payload_digest", F.col("refers_to_record").alias("record_id")
    )
    join_keys = ["payload_digest", "record_id"]
    referenced_keys = materialize(revisits.select(join_keys).distinct())
    if not referenced_keys.join(
        responses.select(join_keys), join_keys, "left_anti"
    ).isEmpty():
        raise warc_records.WarcError(
            f"{input_dir} has revisits of responses that it does not hold"
        )
    originals = (
        join_annotations(responses, referenced_keys, join_keys, "left_semi")
        .select(*join_keys, F.col("page_id").alias("refers_to"), *payload_cols)
        .distinct()
    )
    resolved_revisits = lookup_join(revisits, originals, on=join_keys, how="inner")
    output_cols = [*header_cols, "refers_to", "payload_digest", *payload_cols]
    response_pages = responses.withColumn("refers_to", F.lit(None).cast("long"))
    return response_pages.select(output_cols).unionByName(
        resolved_revisits.select(output_cols)
    )


def _find_revisits(headers: DataFrame) -> DataFrame:
    """Return pages with a duplicate payload, each with the ID and URL of the original page."""
    originals = (
        headers.groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.min("page_id").alias("first"),
        )
        .where(F.col("first") < F.col("original.page_id"))
        .drop("first")
    )
    joined = lookup_join(
        headers.drop("url"), materialize(originals), on=["digest"], how="inner"
    )
    return materialize(
        joined.where(F.col("page_id") < F.col("original.page_id")).distinct()
    )


def _record_id(*key_parts: object) -> str:
    """Build a record ID that is stable across reruns and that revisits can derive for a response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _target_uri(page: dict) -> str:
    return warc_records.header_uri(page["url"] or f"urn:page:{page['page_id']}")


def _encode_page_record(page: dict, date: str) -> bytes:
    digest = warc_records.base32(page["digest"])
    original = page["original"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page["page_id"], page["url"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = warc_records.http_header(len(page["payload"]))
    if not original:
        return warc_records.encode_record(fields, block + page["payload"])
    revisit_fields = {
        "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(
            original["page_id"], original["url"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return warc_records.encode_record(fields | revisit_fields, block)


def _encode_warcinfo_record(name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name, date),
        "WARC-Date": date,
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return warc_records.encode_record(
        fields, b"software: covermill\r\nformat: WARC/1.1\r\n"
    )


def _write_archives(
    files: FileSet, date: str, max_file_bytes: int, batches: Batches
) -> Iterator[Columns]:
    pages = (
        page
        for batch in chunk_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for first_page, name in zip(pages, attempt_file_names(".warc.gz")):
        with files.create(name) as archive:
            size, count = archive.write(_encode_warcinfo_record(name, date)), 0
            for page in chain([first_page], pages):
                size, count = (
                    size + archive.write(_encode_page_record(page, date)),
                    count + 1,
                )
                if size >= max_file_bytes:
                    break
        yield [name], [count], [size]


def _parse_record(fields: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    payload = warc_records.http_payload(block)
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if (
        fields["warc-type"] == RESPONSE
        and warc_records.payload_digest(payload) != digest
    ):
        raise warc_records.WarcError(
            f"record {fields['warc-record-id']} has a damaged payload"
        )
    return (
        int(fields["page-id"]) if "page-id" in fields else None,
        fields["warc-target-uri"],
        fields["warc-type"],
        fields["warc-record-id"],
        fields.get("warc-refers-to"),
        digest,
        len(payload),
        payload if with_payload else None,
    )


def _read_archives(
    files: FileSet, with_payloads: bool, batches: Batches
) -> Iterator[Columns]:
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        rows, buffered_bytes = [], 0
        with files.open(name) as archive:
            for fields, block in warc_records.decode_records(archive):
                if fields["warc-type"] in (RESPONSE, REVISIT):
                    rows.append(_parse_record(fields, block, with_payloads))
                    buffered_bytes += _HEADER_BYTES + with_payloads * len(block)
                if buffered_bytes >= CHUNK_BYTES:
                    yield list(zip(*rows))
                    rows, buffered_bytes = [], 0
        if rows:
            yield list(zip(*rows))
