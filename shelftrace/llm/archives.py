"""Write pages to WARC files with payload deduplication, and read those files."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrace.llm.frames import Columns, broadcast_if_small, map_batches, materialize
from shelftrace.llm.warc_format import (
    EXACT_URI_FIELD,
    PAGE_ID_FIELD,
    REVISIT_PROFILE,
    WarcRecord,
    build_gzip_record,
    ensure_trailing_zero_byte,
    encode_header_uri,
    build_http_header,
    read_records,
)
from shelftrace.operators.joins import join_lookup
from shelftrace.sources.filesystem import Location, escape_glob

MIN_REVISIT_BYTES = 100

_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
_RECORDS_PER_BATCH = 256
_RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_type string, record_id string, page_id string, url string, "
    "captured_at string, refers_to_record string, payload_bytes bigint, payload_digest string, payload binary"
)


def _build_captures(pages: DataFrame, captured_at: Column) -> DataFrame:
    """Return each page's ``payload``, ``digest`` and a ``capture`` struct that identifies its record and orders duplicates."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    timestamp = F.coalesce(
        captured_at.cast("timestamp_ntz"), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    # to_csv is the only way to format a naive timestamp without converting it through the session time zone.
    date = F.to_csv(F.struct(timestamp), {"timestampNTZFormat": _DATE_FORMAT})
    url = F.make_valid_utf8("url").alias("url")
    df = pages.select(
        F.col("page_id").cast("bigint"),
        url,
        date.alias("date"),
        payload.alias("payload"),
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    record_hash = F.md5(F.to_json(F.struct("page_id", "url", "date", "digest")))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    capture = F.struct(
        F.isnull("page_id").alias("unnumbered"),
        "page_id",
        "date",
        "url",
        record_id.alias("record_id"),
    )
    return df.select(capture.alias("capture"), "digest", "payload")


def _serialize_record(row: dict, level: int) -> bytes:
    capture = row["capture"]
    original = row["original"]
    url = capture["url"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": encode_header_uri(url),
        EXACT_URI_FIELD: None if encode_header_uri(url) == url else url.encode().hex(),
        PAGE_ID_FIELD: capture["page_id"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = original["record_id"]
        fields["WARC-Refers-To-Target-URI"] = encode_header_uri(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
    return build_gzip_record(
        fields, build_http_header(row["size"]) + (row["payload"] or b""), level
    )


def _build_gzip_members(batch: pa.RecordBatch, level: int) -> Iterator[Columns]:
    """Serialize each record as a gzip member, omitting its trailing zero byte."""
    yield {
        "member": [
            ensure_trailing_zero_byte(_serialize_record(row, level))[:-1]
            for row in batch.to_pylist()
        ]
    }


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: Column | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = 20_000,
    compression_level: int = 3,
) -> None:
    """Write one record per page to ``*.warc.gz`` files in a new ``output_dir``, which is published atomically.

    The payload is the UTF-8 HTML. Among duplicate payloads of at least ``min_revisit_bytes``, the page with the lowest
    id is a response and the others are revisits of it. ``captured_at`` is a naive UTC timestamp (default: 1970-01-01).

    Null HTML becomes an empty payload, and long HTML is not truncated. A null id or URL is omitted from its record, and
    null ids sort last. Ties on id are broken by timestamp and URL, and identical rows produce identical records.
    Invalid UTF-8 in a URL becomes U+FFFD. Other columns are ignored. Empty input produces a directory with no records.
    """
    captures = _build_captures(pages, F.lit(captured_at)).withColumn(
        "size", F.octet_length("payload")
    )
    by_digest = captures.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("capture").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    originals = materialize(duplicates.select("digest", "original"), "originals")
    joined_df = captures.join(
        broadcast_if_small(
            originals, F.zeroifnull(F.octet_length("original.url")) + 320
        ),
        "digest",
        "left",
    )

    is_revisit = F.col("original.record_id") != F.col("capture.record_id")
    payload = F.when(is_revisit, None).otherwise(F.col("payload"))
    records = joined_df.withColumns(
        {"payload": payload, "original": F.when(is_revisit, F.col("original"))}
    )
    members = map_batches(
        records, partial(_build_gzip_members, level=compression_level), "member binary"
    )

    # Spark's text writer passes bytes through unchanged, and the line separator restores the trailing zero byte. This
    # reuses Spark's commit protocol and file system support, so task retries do not leave duplicate output.
    target = Location(pages.sparkSession, output_dir)
    staging_dir = target.draft()
    writer = members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(staging_dir.path, compression="none", lineSep="\0")
    for name in staging_dir.names("part-*.txt"):
        (staging_dir / f"{name.removesuffix('.txt')}.warc.gz").publish(
            staging_dir / name
        )
    target.publish(staging_dir)


def _record_to_row(record: WarcRecord, with_payload: bool) -> dict[str, object]:
    record_type = record.fields.get("warc-type", "damaged")
    payload = record.payload
    has_payload = record_type not in ("revisit", "damaged")
    return {
        "offset": record.offset,
        "length": record.length,
        "record_type": record_type,
        "record_id": record.fields.get("warc-record-id"),
        "page_id": record.fields.get(PAGE_ID_FIELD.lower()),
        "url": record.url,
        "captured_at": record.fields.get("warc-date"),
        "refers_to_record": (
            record.fields.get("warc-refers-to") if record_type == "revisit" else None
        ),
        "payload_bytes": len(payload) if has_payload else None,
        "payload_digest": hashlib.sha256(payload).hexdigest() if has_payload else None,
        "payload": payload if has_payload and with_payload else None,
    }


def _parse_files(files: pa.RecordBatch, with_payloads: bool) -> Iterator[Columns]:
    for path, content in zip(files["path"].to_pylist(), files["content"]):
        for records in batched(
            read_records(content.as_py(), path.endswith(".gz")), _RECORDS_PER_BATCH
        ):
            rows = [_record_to_row(record, with_payloads) for record in records]
            yield {
                "file": [path] * len(rows),
                **{name: [row[name] for row in rows] for name in rows[0]},
            }


def read_archives(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in ``input_dir``, one row per record. Files are not split across tasks.

    ``file``, ``offset`` and ``length`` locate the record. ``payload_bytes`` and ``payload_digest`` (SHA-256) are
    computed from the stored bytes. A revisit inherits them, and its ``payload``, from the referenced record, whose
    page id is ``refers_to``; they are null if that record is not in the directory. A corrupt byte range produces a row
    with ``record_type`` "damaged" and does not affect other records.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc{,.gz}")
        .load(escape_glob(input_dir))
    )
    parsed_df = map_batches(
        files.select("path", "content"),
        partial(_parse_files, with_payloads=with_payloads),
        _RECORD_SCHEMA,
    )
    casts = {
        "page_id": F.col("page_id").try_cast("bigint"),
        "captured_at": F.col("captured_at").try_cast("timestamp_ntz"),
    }
    records = materialize(parsed_df.withColumns(casts), "records")

    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    revisits = records.filter("refers_to_record IS NOT NULL")
    non_revisits = records.filter("refers_to_record IS NULL")
    referenced_df = non_revisits.join(
        revisits.select(F.col("refers_to_record").alias("record_id")).distinct(),
        "record_id",
        "left_semi",
    )
    original = F.min(
        F.struct(F.col("page_id").alias("refers_to"), *payload_cols)
    ).alias("original")
    originals = referenced_df.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        original
    )
    resolved_df = join_lookup(
        revisits.drop(*payload_cols), originals, "refers_to_record", how="left"
    ).select("*", "original.*")
    return non_revisits.unionByName(
        resolved_df.drop("original"), allowMissingColumns=True
    )
