"""Read the text layer of a simple PDF file, for use inside a Spark task.

The reader traverses the page tree, decompresses each page's content streams and decodes the text strings as
Windows-1252. Scanned documents, encryption, object streams and composite fonts require a parser backend.
"""

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

OBJECT_HEADER = re.compile(rb"(?<!\d)(\d+)\s+\d+\s+obj\b")
OBJECT_END = re.compile(rb"(?P<stream>\bstream\r?\n)|\bendobj")
STREAM_END = re.compile(rb"\s*endstream")
DIRECT_LENGTH = re.compile(rb"/Length\s+(\d+)\b(?!\s+\d+\s+R)")
INDIRECT_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R")

# Parentheses within a literal string may be left unescaped if they are balanced.
PARENTHESIS = re.compile(rb"\\.|[()]", re.DOTALL)
DICTIONARY_DELIMITER = re.compile(rb"<<|>>")
# The optional text-showing operator after a string or an array.
SHOW_TEXT_OPERATOR = re.compile(rb"""\s*+(Tj|TJ|'|")?""")
# Matches a string (only its opening parenthesis if nested), a bracket, a comment, or a name with an optional Tf.
TOKEN = re.compile(
    rb"(\((?:[^()\\]++|\\.)*+\)|\(|<[0-9A-Fa-f\s]*+(?:>|\Z)|[\[\]])"
    + SHOW_TEXT_OPERATOR.pattern
    + rb"|(%)[^\r\n]*+|/([^\s/()<>\[\]%]*+)[\s\d.+-]*+(Tf)?",
    re.DOTALL,
)
ESCAPE = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.DOTALL)

# Backslash escape sequences in literal strings, mapped to their decoded bytes.
ESCAPES = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}

# Page content is decompressed and tokenized in chunks of this size, so only the extracted text stays in memory.
PIECE_BYTES = 1 << 20

PdfObjects = dict[int, tuple[bytes, bytes | None]]


def read_text_layer(data: bytes) -> list[list[str]]:
    """Return the text strings of each page, in order. Raise ValueError with the reason if the PDF is unreadable."""
    if not data.rstrip(b"\0\t\n\f\r ").endswith(b"%%EOF"):
        raise ValueError("PDF is cut off")
    objects, trailers = _parse_objects(data)
    if b"/Encrypt" in trailers:
        raise ValueError("PDF is encrypted")
    if any(
        b"/ObjStm" in entries and stream is not None
        for entries, stream in objects.values()
    ):
        raise ValueError("PDF uses object streams")
    try:
        catalog, _ = objects[_get_references(objects, trailers, b"Root")[0]]
        return [
            _extract_page_text(objects, *page)
            for page in _collect_pages(
                objects, _get_references(objects, catalog, b"Pages")[0]
            )
        ]
    except (LookupError, zlib.error) as error:
        raise ValueError("PDF is damaged") from error


def _parse_objects(data: bytes) -> tuple[PdfObjects, bytes]:
    """Return each object's latest dictionary and stream, keyed by object number, and all trailers, newest first."""
    objects, trailers, offset = {}, [], 0
    while header := OBJECT_HEADER.search(data, offset):
        trailers.append(data[offset : header.start()])
        end_match = OBJECT_END.search(data, header.end())
        if not end_match:
            raise ValueError("PDF has an unfinished object")
        entries = data[header.end() : end_match.start()]
        stream = None
        offset = end_match.end()
        if end_match["stream"]:
            length_match = DIRECT_LENGTH.search(entries)
            stream_end = (
                offset + int(length_match[1])
                if length_match
                else data.find(b"endstream", offset)
            )
            if not offset <= stream_end <= len(data) or not STREAM_END.match(
                data, stream_end
            ):
                raise ValueError("PDF has a stream of the wrong length")
            stream = data[offset:stream_end]
            offset = stream_end
        objects[int(header[1])] = entries, stream
        if b"/XRef" in entries:
            trailers.append(entries)
    return objects, b"\n".join([data[offset:], *reversed(trailers)])


def _get_references(objects: PdfObjects, entries: bytes, key: bytes) -> list[int]:
    """Return the object numbers referenced under `key`, either inline or through an indirect array."""
    match = re.search(rb"/" + key + rb"\s*(\[[^\]]*\]|(\d+)\s+\d+\s+R)", entries)
    if not match:
        return []
    target = objects[int(match[2])][0] if match[2] else b""
    return [
        int(number)
        for number in INDIRECT_REFERENCE.findall(
            target if target.lstrip().startswith(b"[") else match[1]
        )
    ]


def _get_dictionary(objects: PdfObjects, entries: bytes, key: bytes) -> bytes:
    """Return the inline or indirect dictionary under `key`, or empty bytes if there is none."""
    match = re.search(
        rb"/" + re.escape(key) + rb"(?:\s+(\d+)\s+\d+\s+R|\s*(?=<<))", entries
    )
    if match and match[1]:
        return objects.get(int(match[1]), (b"", None))[0]
    return (
        entries[
            match.end() : _find_closing_delimiter(
                DICTIONARY_DELIMITER, entries, match.end()
            )
        ]
        if match
        else b""
    )


def _find_closing_delimiter(
    delimiter_pattern: re.Pattern, data: bytes, start: int
) -> int | None:
    """Return the end offset of the possibly nested string or dictionary at `start`, or None if it is unterminated."""
    depth = 0
    for delimiter in delimiter_pattern.finditer(data, start):
        depth += (delimiter[0] in (b"(", b"<<")) - (delimiter[0] in (b")", b">>"))
        if not depth:
            return delimiter.end()
    return None


def _collect_pages(objects: PdfObjects, root: int) -> list[tuple[bytes, bytes]]:
    """Traverse the page tree and return each page with its own or inherited resources."""
    pages, stack, visited = [], [(root, b"")], set()
    while stack:
        object_number, inherited_resources = stack.pop()
        if object_number in visited:
            raise ValueError("PDF has a loop in its page tree")
        visited.add(object_number)
        entries, _ = objects[object_number]
        resources = (
            _get_dictionary(objects, entries, b"Resources") or inherited_resources
        )
        children = _get_references(objects, entries, b"Kids")
        stack.extend((child, resources) for child in reversed(children))
        if re.search(rb"/Type\s*/Page\b", entries):
            pages.append((entries, resources))
        elif not children and not re.search(rb"/Kids\s*\[\s*\]", entries):
            raise ValueError("PDF has a broken page tree")
    count_match = re.search(rb"/Count\s+(\d+)\b(?!\s+\d+\s+R)", objects[root][0])
    if count_match and int(count_match[1]) > len(pages):
        raise ValueError("PDF has fewer pages than it states")
    return pages


def _extract_page_text(objects: PdfObjects, page: bytes, resources: bytes) -> list[str]:
    texts, used_fonts = _extract_strings_and_fonts(_iter_page_content(objects, page))
    fonts = _get_dictionary(objects, resources, b"Font")
    if any(
        re.search(rb"/Subtype\s*/Type0\b", _get_dictionary(objects, fonts, name))
        for name in used_fonts
    ):
        raise ValueError("PDF uses composite fonts")
    return texts


def _iter_page_content(objects: PdfObjects, page: bytes) -> Iterator[bytes]:
    for object_number in _get_references(objects, page, b"Contents"):
        entries, stream = objects[object_number]
        filters = re.findall(rb"/(\w+)Decode\b", entries)
        if stream is None or filters not in ([], [b"Flate"]):
            raise ValueError("PDF page content is neither plain nor Flate-compressed")
        yield from _decompress_stream(stream) if filters else [stream]
        yield b"\n"


def _decompress_stream(stream: bytes) -> Iterator[bytes]:
    decompressor = zlib.decompressobj()
    while not decompressor.eof:
        chunk = decompressor.decompress(stream, PIECE_BYTES)
        if not chunk and not decompressor.eof:
            raise ValueError("PDF page content is incomplete")
        stream = decompressor.unconsumed_tail
        yield chunk


def _extract_strings_and_fonts(chunks: Iterable[bytes]) -> tuple[list[str], set[bytes]]:
    """Return the text strings rendered by a content stream and the names of the fonts they use."""
    texts = []
    used_fonts = set()
    font = b""
    strings = []
    in_array = False
    for operand, operator in _iter_operands(chunks):
        if operator == b"Tf":
            font = operand
            continue
        if operand == b"[":
            strings, in_array = [], True
        elif operand == b"]":
            in_array = False
        elif in_array:
            strings.append(operand)
        else:
            strings = [operand]
        if operator:
            text = b"".join(map(_decode_string, strings))
            texts.append(
                text.decode()
                if text.isascii()
                else text.decode("cp1252", errors="replace")
            )
            used_fonts.add(font)
    return texts, used_fonts


def _iter_operands(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, bytes | None]]:
    """Yield each string, bracket and font name with its operator, buffering tokens across chunk boundaries."""
    remainder = b""
    for chunk in chain(chunks, [None]):
        content = remainder + (chunk or b"")
        remainder = b""
        offset = 0
        while token := TOKEN.search(content, offset):
            (operand, operator, comment, name, font_operator), offset = (
                token.groups(),
                token.end(),
            )
            if operand == b"(":
                end = _find_closing_delimiter(PARENTHESIS, content, token.start())
                if end is None and chunk is None:
                    raise ValueError("PDF has an unfinished string")
                operator_match = SHOW_TEXT_OPERATOR.match(content, end or len(content))
                operand = content[token.start() : end]
                operator = operator_match[1]
                offset = operator_match.end()
            if chunk is not None and offset >= len(content) - 1:
                prefix = operand or comment or b""
                remainder = prefix + re.sub(
                    rb"\s+",
                    b"\n",
                    content[offset if comment else token.start() + len(prefix) :],
                )
                break
            if font_operator:
                yield name, font_operator
            elif operand:
                yield operand, operator


def _decode_string(string: bytes) -> bytes:
    body = string[1:-1]
    if string.startswith(b"<"):
        digits = "".join(body.decode().split())
        return bytes.fromhex(digits + "0" * (len(digits) % 2))
    return ESCAPE.sub(_unescape, body)


def _unescape(escape: re.Match) -> bytes:
    octal, escaped_char = escape.groups()
    return (
        bytes([int(octal, 8) & 0xFF])
        if octal
        else ESCAPES.get(escaped_char, escaped_char)
    )
