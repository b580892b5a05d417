"""Write pages as WARC 1.1 archives, read archives, and assemble their records into one nested row per capture.

I/O uses Spark's built-in writer and reader, so it works on any storage and failed tasks leave no partial files.
A null payload is treated as empty, and a null URL is written as `about:blank`. Rows and records are
deduplicated, an empty table produces an empty folder and no captures, and extra columns are ignored.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.arrays import let, once
from docketry.llm.warc_records import RECORD_SCHEMA, read_records
from docketry.operators.joins import lookup_join
from docketry.operators.sizing import coalesce_for_write
from docketry.sources import filesystem
from docketry.sources.scratch import checkpoint_to_parquet

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Primary records define a capture; auxiliary records are attached to one.
PRIMARY_RECORD_TYPES = ("response", "revisit", "resource")
AUXILIARY_RECORD_TYPES = ("request", "metadata")
RECORDS_PER_FILE = 30_000


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 100,
    compress: bool = True,
) -> None:
    """Write a request, a response and a metadata record for each `page_id`, `url` and `html` into a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id gets the response,
    and the others get a revisit record that refers to it. The metadata record holds the `page-id`.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    uri = let(
        F.coalesce(F.col("url").cast("string"), F.lit("about:blank")),
        _escape_control_chars,
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("bigint"),
        uri.alias("uri"),
        F.octet_length(payload).alias("length"),
        payload.alias("payload"),
        once(F.sha2(payload, 256)).alias("digest"),
    ).withColumn(
        "capture",
        F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), "uri", "digest")),
    )

    capture_index = _materialize(
        hashed_pages.groupBy("capture", "page_id", "uri", "digest", "length").count(),
        pages,
    )
    eligible = capture_index.filter(F.col("length") >= min_revisit_bytes)
    original = F.min(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "capture", "uri")
    ).alias("original")
    shared_digests = (
        eligible.groupBy("digest")
        .agg(original, F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    revisits = lookup_join(
        eligible, _materialize(shared_digests, capture_index), ["digest"]
    ).filter("capture != original.capture")
    revisits = _materialize(revisits, capture_index)

    # Join only against revisits and duplicate rows, which avoids shuffling the payloads when those are few.
    duplicates = _materialize(
        capture_index.filter("count > 1")
        .select("capture")
        .join(revisits, "capture", "left_anti"),
        capture_index,
    )
    responses = coalesce_for_write(
        hashed_pages.join(
            duplicates.union(revisits.select("capture")), "capture", "left_anti"
        ),
        pages,
    )
    if not duplicates.isEmpty():
        responses = responses.union(
            coalesce_for_write(
                hashed_pages.join(duplicates, "capture", "left_semi").distinct(), pages
            )
        )

    format_capture = partial(
        _format_capture_records,
        fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    revisit_headers = {
        "WARC-Profile": F.lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id(F.col("original.capture"), 0),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
    }
    records = responses.select(format_capture("response", F.col("payload"), {})).union(
        revisits.select(format_capture("revisit", F.lit(""), revisit_headers))
    )
    writer = records.write.option("maxRecordsPerFile", RECORDS_PER_FILE // 3)
    writer.text(folder, compression="gzip" if compress else "none", lineSep=2 * CRLF)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read every plain or gzipped archive in the folder into one row per record; see `warc_records.RECORD_SCHEMA`.

    Each archive is read by one task and must fit in its memory. A corrupt archive yields the records before the
    corruption, then a row with an `error`. If `payloads` is false, only payload sizes and digests are kept.
    """
    files = spark.read.load(
        filesystem.escape_glob(folder), "binaryFile", recursiveFileLookup=True
    )
    return files.select("path", "content").mapInArrow(
        partial(read_records, payloads), RECORD_SCHEMA
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture, with `capture_id`, `response`, `requests` and `metadata`.

    Records belong together if WARC-Concurrent-To links them, in either direction and through any number of
    request and metadata records. `response` may also be a revisit or resource record. An auxiliary record that is
    not connected to a primary record becomes its own capture, with a null `response`.
    """
    capture_records = records.filter(
        F.col("record_type").isin(*PRIMARY_RECORD_TYPES, *AUXILIARY_RECORD_TYPES)
    )
    record_id = F.coalesce(
        "record_id", F.concat_ws("#", "path", F.col("offset").cast("string"))
    )
    checkpointed = checkpoint_to_parquet(
        capture_records.withColumn("record_id", record_id)
    )
    directed_edges = checkpointed.select(
        "record_id", F.explode("concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "record_id"))

    is_primary = F.col("record_type").isin(*PRIMARY_RECORD_TYPES)
    primary_ids = (
        checkpointed.filter(is_primary)
        .select("record_id", F.col("record_id").alias("capture_id"))
        .distinct()
    )
    auxiliary_records = checkpointed.filter(~is_primary)
    pending_edges = _materialize(
        edges.distinct().join(auxiliary_records, "record_id", "left_semi"), checkpointed
    )
    frontier = primary_ids
    assignments = primary_ids.limit(0)
    while not (pending_edges.isEmpty() or frontier.isEmpty()):
        candidates = lookup_join(
            pending_edges, frontier.withColumnRenamed("record_id", "other"), ["other"]
        )
        frontier = _materialize(
            candidates.groupBy("record_id").agg(
                F.min("capture_id").alias("capture_id")
            ),
            checkpointed,
        )
        assignments = assignments.union(frontier)
        pending_edges = _materialize(
            pending_edges.join(frontier, "record_id", "left_anti"), checkpointed
        )

    def deduplicate_records(df: DataFrame) -> DataFrame:
        record = F.min_by(
            F.struct(*df.drop("error").columns), F.struct("path", "offset")
        )
        return df.groupBy("record_id").agg(record.alias("record"))

    def collect_records(record_type: str) -> Column:
        return F.sort_array(
            F.collect_list(
                F.when(F.col("record.record_type") == record_type, F.col("record"))
            )
        )

    auxiliary_by_capture = (
        deduplicate_records(auxiliary_records)
        .join(assignments, "record_id", "left")
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )
    captures = (
        deduplicate_records(checkpointed.filter(is_primary))
        .toDF("capture_id", "response")
        .join(auxiliary_by_capture, "capture_id", "full")
    )
    captures = coalesce_for_write(captures, checkpointed)
    return captures.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("requests", "metadata")}
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add the `original` capture that each revisit refers to; null for non-revisits and unmatched references."""
    captures = checkpoint_to_parquet(captures)
    revisits = captures.filter(F.col("response.refers_to").isNotNull()).select(
        "*", "response.refers_to"
    )
    originals = captures.select(
        F.col("capture_id").alias("refers_to"), F.struct("*").alias("original")
    )
    referenced = _materialize(
        originals.join(
            revisits.select("refers_to").distinct(), "refers_to", "left_semi"
        ),
        captures,
    )
    resolved = coalesce_for_write(
        lookup_join(revisits, referenced, ["refers_to"], "left").drop("refers_to"),
        captures,
    )
    return resolved.unionByName(
        captures.filter(F.col("response.refers_to").isNull()), allowMissingColumns=True
    )


def metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of a field in a capture's `metadata` records, or null."""
    lines = F.split(F.concat_ws(CRLF, metadata["head"]), CRLF)
    line = F.get(F.filter(lines, lambda candidate: candidate.startswith(f"{name}:")), 0)
    return F.trim(F.substr(line, F.lit(len(name) + 2)))


def _materialize(df: DataFrame, origin: DataFrame) -> DataFrame:
    """Checkpoint `df` to Parquet, limiting the file count based on the size of `origin`."""
    return checkpoint_to_parquet(coalesce_for_write(df, origin))


def _escape_control_chars(uri: Column) -> Column:
    """Percent-encode control characters and spaces, which could terminate a header line or be trimmed from it."""

    def encode_char(char: Column) -> Column:
        return F.when(char <= " ", F.concat(F.lit("%"), F.hex(char))).otherwise(char)

    return F.when(
        uri.rlike(r"[\x00-\x20]"),
        F.concat_ws("", F.transform(F.split(uri, ""), encode_char)),
    ).otherwise(uri)


def _record_id(capture_hash: Column, record_index: int) -> Column:
    """Build a UUID from the capture hash, with `record_index` as its last digit."""
    groups = (
        F.substring(capture_hash, *span)
        for span in ((1, 8), (9, 4), (13, 3), (16, 3), (19, 11))
    )
    return F.format_string(f"<urn:uuid:%s-%s-8%s-8%s-%s{record_index}>", *groups)


def _format_capture_records(
    date: str, anchor_type: str, payload: Column, more_headers: dict[str, Column]
) -> Column:
    """Serialize the three records of a capture, omitting the trailing record separator."""

    def format_record(
        record_index: int,
        record_type: str,
        content_type: str,
        block: Column,
        headers: dict[str, Column],
    ) -> Column:
        fields = {
            "WARC-Type": F.lit(record_type),
            "WARC-Record-ID": _record_id(F.col("capture"), record_index),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.col("uri"),
            **headers,
            "Content-Type": F.lit(content_type),
            "Content-Length": F.octet_length(block).cast("string"),
        }
        lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
        return F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines, F.lit(""), block)

    host, path = (
        F.regexp_extract("uri", r"^[^:/]+://(?:[^/?#]*@)?([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    request = F.format_string(f"GET /%s HTTP/1.1{CRLF}Host: %s{CRLF}{CRLF}", path, host)
    head_template = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: %d{CRLF}{CRLF}"
    response = F.concat(F.format_string(head_template, "length"), payload)
    metadata = F.coalesce(
        F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(CRLF)),
        F.lit(""),
    )
    concurrent_header = {"WARC-Concurrent-To": _record_id(F.col("capture"), 0)}
    digest_header = {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest")}
    return F.concat_ws(
        2 * CRLF,
        format_record(
            0,
            anchor_type,
            "application/http; msgtype=response",
            response,
            digest_header | more_headers,
        ),
        format_record(
            1,
            "request",
            "application/http; msgtype=request",
            request,
            concurrent_header,
        ),
        format_record(
            2, "metadata", "application/warc-fields", metadata, concurrent_header
        ),
    )
