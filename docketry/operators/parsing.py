"""Parse files into layout elements.

Every parser maps rows of `path` and `content` to rows of `path` and `parsed`, which has the `PARSED` schema.
An unreadable file still produces a row, with an error message and no elements.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.functions.arrays import count_items, let
from docketry.operators.pdf import read_text_layer
from docketry.operators.sizing import limit_arrow_batches

ELEMENTS = (
    "array<struct<id: bigint, type: string, content: string, confidence: double, "
    "bbox: array<struct<page_id: bigint, coord: array<bigint>>>>>"
)
PARSED = f"struct<document: struct<elements: {ELEMENTS}>, error_message: string, metadata: map<string, string>>"

UNREAD = "file could not be read"
PDF_SIGNATURE = b"%PDF-"
PAGE_FOOTER = r"^Page [0-9]+\z"

# Intermediate schema shared by all formats: the text lines of each page, or an error message.
PAGES = "struct<pages: array<array<string>>, error: string>"
ARROW_PAGES = pa.struct(
    [("pages", pa.list_(pa.list_(pa.string()))), ("error", pa.string())]
)
# Buffered PDF text is flushed to Spark once it reaches this size.
RETURNED_BYTES = 1 << 20


def is_pdf(content: Column | str = "content") -> Column:
    """Return whether the content starts with the PDF signature. File extensions are unreliable and are ignored."""
    return F.substring(content, 1, len(PDF_SIGNATURE)) == F.lit(PDF_SIGNATURE)


def parse_documents(files: DataFrame) -> DataFrame:
    """Parse PDFs and UTF-8 text in one pass over the files. Only PDF content is sent to Python."""
    limit_arrow_batches(files.sparkSession)
    pdf_pages = F.arrow_udf(read_pdfs, PAGES)(F.when(is_pdf(), F.col("content")))
    return _build_parsed_documents(
        files,
        F.when(is_pdf(), pdf_pages).otherwise(_parse_text_pages(F.col("content"))),
    )


def parse_text(files: DataFrame) -> DataFrame:
    """Parse UTF-8 text into one element per non-blank line, splitting pages on form feeds. Uses no Python UDFs."""
    return _build_parsed_documents(files, _parse_text_pages(F.col("content")))


def filter_non_empty_files(files: DataFrame) -> DataFrame:
    """Drop zero-byte files. Unreadable files, whose `content` is null, are kept."""
    return files.filter(~F.length("content").eqNullSafe(0))


def read_pdfs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Parse each PDF into a `PAGES` struct, preserving input order.

    Compressed files can expand to many times their size, so output is flushed incrementally to limit memory use.
    """
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for row_number, data in enumerate(batch, 1):
            buffer.append(pa.array([_parse_pdf_pages(data.as_py())], ARROW_PAGES))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= RETURNED_BYTES or row_number == len(batch):
                yield pa.concat_arrays(buffer)
                buffer, buffered_bytes = [], 0


def _parse_text_pages(content: Column) -> Column:
    def split_pages(text: Column) -> Column:
        page_texts = F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\f")
        return F.struct(
            F.transform(page_texts, lambda page: F.split(page, "\n")).alias("pages"),
            F.when(content.isNull(), UNREAD)
            .when(text.isNull(), "file is not valid UTF-8")
            .alias("error"),
        )

    return let(F.try_validate_utf8(content.cast("string")), split_pages)


def _parse_pdf_pages(data: bytes | None) -> dict:
    try:
        return {"pages": read_text_layer(data) if data else None}
    except ValueError as error:
        return {"error": str(error)}


def _build_elements(pages: Column) -> Column:
    """Convert the non-blank lines of all pages into layout elements, each with a sequential ID and a type."""

    def get_non_blank_lines(lines: Column, page_index: Column) -> Column:
        non_blank_lines = F.filter(
            lines, lambda line: F.btrim(line, F.lit(" \t")) != ""
        )
        return F.transform(
            non_blank_lines,
            lambda line: F.struct(line.alias("text"), page_index.alias("page")),
        )

    def build_element(line: Column, index: Column) -> Column:
        text = line["text"]
        is_footer = text.startswith("Page ") & text.rlike(PAGE_FOOTER)
        bbox = F.struct(
            line["page"].cast("bigint").alias("page_id"),
            F.lit(None).cast("array<bigint>").alias("coord"),
        )
        return F.struct(
            index.cast("bigint").alias("id"),
            F.when(is_footer, "page_footer").otherwise("text").alias("type"),
            text.alias("content"),
            F.lit(1.0).alias("confidence"),
            F.array(bbox).alias("bbox"),
        )

    return F.transform(
        F.flatten(F.transform(pages, get_non_blank_lines)), build_element
    )


def _build_parsed_documents(files: DataFrame, parse_result: Column) -> DataFrame:
    def build_payload(elements: Column, error: Column) -> Column:
        has_elements = count_items(elements) > 0
        return F.struct(
            F.when(has_elements, F.struct(elements.alias("elements"))).alias(
                "document"
            ),
            F.when(~has_elements, F.coalesce(error, F.lit("file holds no text"))).alias(
                "error_message"
            ),
            F.lit(None).cast("map<string, string>").alias("metadata"),
        )

    parsed = let(
        parse_result,
        lambda result: let(
            _build_elements(result["pages"]),
            lambda elements: build_payload(elements, result["error"]),
        ),
    )
    return filter_non_empty_files(files).select("path", parsed.alias("parsed"))
