"""Pure-Python reference parser for uploaded files, used to verify jobs that read PDFs and so have no SQL equivalent."""

import codecs
import re
import zlib
from pathlib import Path

import pyarrow.parquet as pq

from docketry.operators.expected_sql import LINE_FIELDS, ORDER_FIELDS


def uploads(data_dir: str) -> dict[str, bytes]:
    files = pq.read_table(Path(data_dir, "source_files.parquet")).to_pylist()
    return {file["path"]: file["content"] for file in files if file["content"]}


def parse_pages(content: bytes) -> list[list[str]]:
    if not content.startswith(b"%PDF-"):
        try:
            return [re.split("\r?\n", page) for page in content.decode().split("\f")]
        except UnicodeDecodeError:
            return []
    if b"/Encrypt" in content or not content.endswith(b"%%EOF\n"):
        return []
    objects = dict(re.findall(rb"\n(\d+) 0 obj\n(.*?)\nendobj", content, re.DOTALL))
    pages = []
    for page_ref in re.search(rb"/Kids \[(.*?)\]", content)[1].split()[::3]:
        stream_dict, _, stream = objects[
            re.search(rb"/Contents (\d+)", objects[page_ref])[1]
        ].partition(b"\nstream\n")
        stream = zlib.decompress(stream) if b"Flate" in stream_dict else stream
        strings = re.findall(rb"^\((.*)\) Tj", stream, re.MULTILINE)
        pages.append(
            [_unescape_pdf_string(string).decode("cp1252") for string in strings]
        )
    return pages


def parse_elements(content: bytes) -> list[tuple[int, str, str, int]]:
    """Return the ID, type, content and page of each element."""
    nonblank = [
        (line, page)
        for page, lines in enumerate(parse_pages(content))
        for line in lines
        if line.strip(" \t")
    ]
    return [
        (
            index,
            "page_footer" if re.fullmatch("Page [0-9]+", line) else "text",
            line,
            page,
        )
        for index, (line, page) in enumerate(nonblank)
    ]


def build_element_rows(files: dict[str, bytes]) -> list[tuple]:
    return [
        (path, *element, element[0] is None)
        for path, content in files.items()
        for element in parse_elements(content) or [(None,) * 4]
    ]


def parse_orders(
    files: dict[str, bytes],
    heading_pattern: str = "RO ([0-9]+)",
    order_fields=ORDER_FIELDS,
    line_fields=LINE_FIELDS,
) -> list[dict]:
    """Return each parseable order with its `path`, `number`, `header` values, `lines` values and `num_parts`."""
    orders = []
    for path, content in files.items():
        records, current_lines = {}, []
        for _, kind, line, _ in parse_elements(content):
            if heading := re.match(heading_pattern, line):
                current_lines = records.setdefault(heading[1], [])
            if kind == "text":
                current_lines.extend(line.split("\n"))
        for ro_number, lines in records.items():
            blocks = [
                block.split("\n")
                for block in re.split(r"\n(?=#[0-9]+(?:\n|\Z))", "\n".join(lines))[1:]
            ]
            if blocks or any(
                line.startswith(f"{label}:")
                for line in lines
                for _, label, _ in order_fields
            ):
                orders.append(
                    {
                        "path": path,
                        "number": ro_number,
                        "header": _extract_field_values(lines, order_fields),
                        "lines": [
                            (
                                cast_value(block[0][1:], "INTEGER"),
                                *_extract_field_values(block, line_fields),
                            )
                            for block in blocks
                        ],
                        "num_parts": sum(
                            line.startswith("Part:")
                            for block in blocks
                            for line in block
                        ),
                    }
                )
    return orders


def _unescape_pdf_string(string: bytes) -> bytes:
    parens_unescaped = re.sub(
        rb"\\(.)", lambda escape: escape[1] if escape[1] in b"()" else escape[0], string
    )
    return codecs.escape_decode(parens_unescaped)[0]


def _extract_field_values(
    lines: list[str], fields: list[tuple[str, str, str]]
) -> tuple:
    def find_value(label: str) -> str | None:
        return next(
            (
                line.partition(":")[2].strip(" ")
                for line in lines
                if line.startswith(f"{label}:")
            ),
            None,
        )

    return tuple(cast_value(find_value(label), kind) for _, label, kind in fields)


def cast_value(text: str | None, kind: str) -> str | int | float | None:
    if text is None or kind == "VARCHAR":
        return text
    digits = re.sub("[$,]", "", text)
    if kind == "DOUBLE":
        return float(digits) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", digits) else None
    return (
        int(digits)
        if re.fullmatch("-?[0-9]+", digits) and -(2**31) <= int(digits) < 2**31
        else None
    )
