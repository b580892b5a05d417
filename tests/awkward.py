"""Small workshop datasets sampled from pools of edge cases. All values are synthetic, many deliberately corrupt."""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import START, pdf, write_dataset

NUMBERS = [
    "0",
    "7",
    "007",
    "9",
    "10",
    "11",
    "12",
    "15",
    "32767",
    "32770",
    "2" * 13,
    "9" * 18,
    "9" * 19,
    "A-1",
]
HEADINGS = ["RO 7", "RO 007", "RO 12x", "RO 9 (continued)", "RO 10\nVIN: A", "RO 11"]
NEAR_MISS_HEADINGS = [
    "ro 7",
    "RO #12",
    " RO 9",
    "R0: 10",
    "see RO 7",
    "x\n  ro #9",
    "x\rRO 5",
    "RO ٣",
    "RO",
    "RO  7",
]
PRINTED_LINES = [
    *("#1", "#2", "#2", "#03", "#99999999999", "#4 ", " #5", "#6\r", "#"),
    *("VIN: ABC", "VIN:", "VIN:   ", " VIN: indented", "vin: lower", "VIN"),
    *("Make: A: B ", "Make:\tTab\t", "Model: Vexé 🔧"),
    *(
        "Year: 2020",
        "Year: 2O20",
        "Year: 20.0",
        "Miles In: 1,234",
        "Miles In: 99999999999",
        "Miles Out: -5",
    ),
    *(
        "Total Due: -$1,234.50",
        "Total Due: $-3",
        "Total Due: 1e3",
        "Sales Tax: .5",
        "Sales Tax: 5.",
        "Sales Tax: $ 5",
    ),
    *(
        "Total Charges: 12 ",
        "Labor Amount: +1",
        "Service Advisor: Ada",
        "Opened: 2024-01-01",
        "Tag:T1",
        "Bay: 3",
    ),
    *(
        "Pay Type: CUST",
        "Pay Type: WARR",
        "Op Code: A",
        "Complaint: said Total Due: $9.99",
        "Technician: Bo",
    ),
    *(
        "Line Subtotal: $10.01",
        "Line Subtotal: N/A",
        "Labor Hours: 0.5",
        "Parts Total: $1.00",
        "[unreadable]",
    ),
    *(
        "Part: bolt (m8)",
        "Part:",
        "Part Number: P\\1",
        "Quantity: 2",
        "Quantity: 2.5",
        "Part Sale: $0.10",
    ),
    *("", " \t", "Page 1", "Page 2 ", "page 3"),
]
INVOICE_LINES = [
    *(
        "INVOICE AP-1",
        "INVOICE AP-2 copy",
        "INVOICE XY-003",
        "invoice AP-4",
        "INVOICE A-5",
        "Supplier: Acme",
    ),
    *(
        "Supplier:",
        "Invoice Date: 1/2/24",
        "Invoice Total: $1,000",
        "Item: nut",
        "Item:",
        "SKU: S1",
        "Quantity: 1.5",
    ),
    *("Quantity: -2", "Amount: $3.50", "Page 1", ""),
]
TABLES = [
    "<table><tr><th>a</th></tr><tr><td>P1</td><td> &amp;lt; &gt; </td><td>2</td><td>$1,000</td><td></td></tr></table>",
    "<table><tr><td></td><td>x\ny</td><td>2.5</td><td>N/A</td><td>-$4.10</td></tr><tr><td>short</td></tr></table>",
]
FOOTERS = ["Page 1", "Page 2", "Page 5", "Page 009", "Page " + "9" * 19, "Page 3 "]
ELEMENT_TYPES = ["text"] * 6 + ["table", "section_header", "page_footer", None]
AMOUNTS = [
    None,
    0.0,
    0.0,
    1.0,
    1.005,
    1.01,
    0.1,
    0.2,
    1.3,
    2.3,
    -2.5,
    50.0,
    51.0,
    123456789.99,
]
TEXTS = [None, "", "a", "A", "a ", "é", "🔧"]
PAYLOAD_VALUES = [
    None,
    "",
    "N/A",
    "$12.50",
    "12.50",
    "-3",
    "3.0",
    "1e3",
    " 4",
    "4\n",
    7,
    2.5,
    2**31,
    -(2**31),
    50,
]
FLOATS = [3.0, 1e-7, 1e16]
TEXT_FIELDS = [
    "ro_number",
    "vin",
    "make",
    "pay_type",
    "op_code",
    "part_number",
    "description",
    "undeclared",
]


def write_edge_case_datasets(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    texts = [
        {
            "path": f"r{index % 5}",
            "ro_number": str(index),
            "ro_content": _generate_text(rng, rng.choice([0, 1, 9, 40, 400])),
        }
        for index in range(40)
    ]
    keyed_values = [
        {
            **rng.choice(texts),
            "field_name": rng.choice(["vin", "total_due", "x"]),
            "keyed_value": rng.choice(TEXTS),
        }
        for _ in range(30)
    ]
    datasets = {
        "source_files": _generate_files(
            rng, HEADINGS + NEAR_MISS_HEADINGS + PRINTED_LINES
        )
        + _generate_pdfs(rng),
        "invoice_files": _generate_files(rng, INVOICE_LINES),
        "parsed_documents": _generate_documents(rng),
        "layout_elements": _generate_archive(rng),
        "record_texts": texts,
        "keyed_values": keyed_values,
        "extraction_results": _generate_calls(rng),
        "ro_headers": _generate_headers(rng),
        "ro_lines": _generate_lines(rng),
        "ro_parts": _generate_parts(rng),
    }
    for name, rows in datasets.items():
        rng.shuffle(rows)
        write_dataset(output_dir, name, rows)


def _generate_text(rng: random.Random, num_lines: int) -> str:
    return "\n".join(rng.choices(PRINTED_LINES, k=num_lines))


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _sample_fields(rng: random.Random, pool: list, *names: str) -> dict:
    return {name: rng.choice(pool) for name in names}


def _generate_files(rng: random.Random, lines: list[str]) -> list[dict]:
    endings = ["\n"] * 5 + ["\r\n", "\f", "\n\f\f", "\r\f", "\r\r\n"]
    texts = [
        "".join(line + rng.choice(endings) for line in rng.choices(lines, k=size))
        for size in (3, 8, 150, 150)
    ]
    contents = [text.encode() for text in texts + texts[2:3] * 2] + [
        b"",
        b"",
        b" \n\f",
        b"RO 1\n\xff",
        b"%PD",
    ]
    names = [
        "a (1).pdf",
        "b[2].PDF",
        "c%20d+e",
        "_f",
        ".g",
        "h:i",
        "j/k",
        "é#?",
        "{l}*",
        "m.txt",
        "n.gz",
    ]
    return [
        {
            "path": name,
            "modified_at": START + timedelta(days=rng.randrange(2)),
            "content": content,
        }
        for name, content in zip(names, contents)
    ]


def _generate_pdfs(rng: random.Random) -> list[dict]:
    printable = [line for line in HEADINGS + PRINTED_LINES if line.isascii()] + [
        "Make: Vexé – €"
    ]
    pages = [rng.choices(printable, k=size) for size in (60, 0, 60)]
    contents = [
        pdf(pages),
        pdf(pages[::-1], compress=True),
        pdf(pages)[:-9],
        pdf([[]]),
        b"%PDF-",
    ]
    return [
        {"path": f"p{index}.txt", "modified_at": START, "content": data}
        for index, data in enumerate(contents)
    ]


def _generate_element(rng: random.Random) -> tuple[str | None, str | None]:
    text_pools = [
        HEADINGS,
        NEAR_MISS_HEADINGS,
        *([_generate_text(rng, size)] for size in (1, 1, 3, 6)),
    ]
    other_pools = [("table", TABLES), ("page_footer", FOOTERS), ("figure", [None, ""])]
    default_type, pool = rng.choice(
        [("text", pool) for pool in text_pools] + other_pools
    )
    return rng.choice(
        [default_type, default_type, rng.choice(ELEMENT_TYPES)]
    ), rng.choice(pool)


def _generate_documents(rng: random.Random) -> list[dict]:
    def make_element() -> dict:
        kind, content = _generate_element(rng)
        boxes = rng.choice(
            [
                None,
                [],
                [{"page_id": 1}],
                [{"page_id": 2, "coord": [1]}, {"page_id": 3}],
                [{}],
            ]
        )
        element = {
            "id": rng.choice([None, *range(25)]),
            "type": kind,
            "content": content,
            "bbox": boxes,
            "extra": [1],
        }
        return {
            key: value
            for key, value in element.items()
            if value is not None or rng.random() < 0.5
        }

    sizes = (0, 1, 3, 90, 90, 90)
    valid = [
        json.dumps(
            {"document": {"elements": [make_element() for _ in range(size)]}, "z": [1]}
        )
        for size in sizes
    ]
    malformed = [
        None,
        "",
        "null",
        "[]",
        "{}",
        '{"document": null}',
        '{"document": {"elements": {"id": 1}}}',
    ]
    truncated = [valid[3][:end] for end in (-1, -3, -12, 500)]
    return [
        {
            "path": f"d{index}",
            "parsed_at": START - timedelta(days=30 * index),
            "parsed": payload,
        }
        for index, payload in enumerate(valid + malformed + truncated)
    ]


def _generate_archive(rng: random.Random) -> list[dict]:
    rows = []
    for path, size in (("a", 200), ("b", 40), ("c", 2), ("d", 1)):
        for element_id in rng.sample(range(-5000, 20_000), size):
            kind, content = _generate_element(rng)
            rows.append(
                {
                    "path": path,
                    "element_id": element_id,
                    "element_type": kind,
                    "element_content": content,
                }
                | _sample_fields(rng, [None, 0, 1, 2, 7], "page_id")
                | _sample_fields(rng, [None, [], [1, 2, 30, 40], [1, None]], "coord")
                | _sample_fields(rng, [None, 0.1, 0.79, 0.8, 1.0], "confidence")
            )
    return _add_duplicates(rng, rows)


def _generate_calls(rng: random.Random) -> list[dict]:
    def make_fields(*names: str) -> dict:
        def make_value(name: str) -> object:
            value = rng.choice(
                PAYLOAD_VALUES
                + (["7", "RO 007", "CUST"] if name in TEXT_FIELDS else FLOATS)
            )
            return rng.choice([{"value": value}] * 6 + [value, {}, [value]])

        return {name: make_value(name) for name in names if rng.random() < 0.9}

    def make_array(make_item) -> object:
        items = [make_item() for _ in range(rng.randrange(4))]
        return rng.choice([items] * 6 + [None, {"value": items}, json.dumps(items)])

    def make_line() -> dict:
        parts = make_array(
            lambda: make_fields("part_number", "description", "quantity", "part_sale")
        )
        return make_fields(
            "line_number", "pay_type", "op_code", "line_subtotal", "labor_hours"
        ) | {"parts": parts}

    def make_payload() -> str | None:
        response = make_fields(
            "ro_number", "vin", "make", "year", "total_charges", "undeclared"
        )
        response["service_lines"] = make_array(make_line)
        error_field = rng.choice(
            [{}] * 4
            + [{"error_message": error} for error in (None, None, "", "timeout")]
        )
        text = json.dumps({"response": response, **error_field})
        return rng.choice(
            [text] * 12 + [text[:-1], None, "", "{}", '{"response": null}']
        )

    rows = [
        {
            "call_id": call_id,
            "path": f"f{rng.randrange(4)}",
            "ro_number": rng.choice(NUMBERS),
            "extracted": make_payload(),
        }
        | {
            "extracted_at": START
            + timedelta(hours=rng.choice([-9000, -0.01, 0, 0, 23.99, 24]))
        }
        for call_id in range(150)
    ]
    return _add_duplicates(rng, rows)


def _generate_headers(rng: random.Random) -> list[dict]:
    keys = [
        (ro_number, file)
        for ro_number in NUMBERS[1:]
        for file in rng.sample(["a", "B", "é", "🔧"], rng.randint(1, 3))
    ]
    keys += [(str(ro_number), rng.choice("aB")) for ro_number in range(100, 180)]
    vins = [
        None,
        "",
        " ",
        "V1",
        " v1 ",
        "V1",
        "P1",
        "É" * 17,
        "0ZZ12345678901234",
        *(f"W{n}" for n in range(20)),
    ]
    plates = [None, "", "p1", "P1 ", "V1", *["TEMP"] * 9, *(f"Q{n}" for n in range(20))]
    return [
        {
            "ro_number": ro_number,
            "source_file": file,
            "vin": rng.choice(vins),
            "license_plate": rng.choice(plates),
        }
        | _sample_fields(rng, TEXTS[:4], "make", "model", "service_advisor")
        | _sample_fields(rng, [None, 20, 1900, 2100], "vehicle_year")
        | _sample_fields(
            rng, [None, -(2**31), 0, 0, 1000, 2001, 2**31 - 1], "miles_in", "miles_out"
        )
        | _sample_fields(
            rng,
            AMOUNTS,
            "total_labor",
            "total_parts",
            "total_misc",
            "total_discounts",
            "sales_tax",
        )
        | _sample_fields(rng, [None, 0.0, 2.3, 2.3, 51.0], "total_charges", "total_due")
        for ro_number, file in keys
    ]


def _generate_child_row(rng: random.Random) -> dict:
    ro_number = rng.choice(["7", rng.choice(NUMBERS), str(rng.randrange(100, 190))])
    names = [
        None,
        "",
        " ",
        "Ann",
        "ANN ",
        "Anne",
        "Änne",
        "Anna",
        "An🔧",
        "A",
        "Bob",
        "Obb",
        "x",
    ]
    return {
        "ro_number": ro_number,
        "line_number": rng.choice([None, 0, 1, 2, 3]),
        "op_code": rng.choice([None, "", "A", "a", "B", "B+", "C", "é"]),
        "technician": rng.choice(names),
    }


def _generate_lines(rng: random.Random) -> list[dict]:
    amount_columns = (
        "labor_subtotal",
        "labor_cost",
        "parts_total",
        "labor_discount",
        "misc_charges",
        "line_subtotal",
    )
    rows = [
        _generate_child_row(rng)
        | _sample_fields(
            rng, ["CUST", "CUST", "WARR", "INTR", "cust", "CUST ", "", None], "pay_type"
        )
        | _sample_fields(
            rng, TEXTS, "operation_description", "complaint", "cause", "correction"
        )
        | _sample_fields(
            rng, [None, -1.0, 0.0, 0.05, 0.25, 0.5, 0.5, 2.0, 24.0, 24.1], "labor_hours"
        )
        | _sample_fields(rng, AMOUNTS, *amount_columns)
        for _ in range(600)
    ]
    return _add_duplicates(rng, rows)


def _generate_parts(rng: random.Random) -> list[dict]:
    rows = [
        _generate_child_row(rng)
        | _sample_fields(
            rng, [None, "", "🔧", "￮", *(f"P{n}" for n in range(14))], "part_number"
        )
        | _sample_fields(rng, TEXTS[:3], "part_description")
        | _sample_fields(rng, [None, -1, 1, 1, 2, 2**31 - 1], "quantity")
        | _sample_fields(rng, AMOUNTS, "part_cost", "part_sale")
        for _ in range(400)
    ]
    return _add_duplicates(rng, rows)
