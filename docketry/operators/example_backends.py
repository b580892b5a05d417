"""Example backends that demonstrate the calling conventions, and an adapter for text-completion models."""

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

MAX_SKIMMED_CHARS = 4000
DOLLAR_AMOUNT = re.compile(r"\$([0-9][0-9,]*\.[0-9]{2})")
LINE_HEADING = re.compile(r"^#([0-9]+)$", re.MULTILINE)

PROMPT = """{instructions}

Answer with one JSON object that has these properties. Use null for a value that the document does not state.
{schema}

The document:
{text}
"""


def page_parser(content: bytes, options: Mapping[str, str]) -> dict[str, Any]:
    """Parse UTF-8 text into one element per non-empty page."""
    if content.startswith(b"%PDF-"):
        raise ValueError("unsupported file")
    try:
        pages = content.decode("utf-8").split("\f")
    except UnicodeDecodeError as error:
        raise ValueError("unsupported file") from error
    elements = [
        {"type": "text", "content": page, "bbox": [{"page_id": page_id}]}
        for page_id, page in enumerate(pages)
        if page
    ]
    return {"elements": elements, "metadata": {"version": options.get("version")}}


def skimming_extractor(
    text: str, schema: Mapping[str, Any], instructions: str
) -> dict[str, Any]:
    """Extract service line numbers from their headings, and use the last dollar amount as the total due.

    Like a hosted model, this extractor rejects input that is too long or unreadable.
    """
    if len(text) > MAX_SKIMMED_CHARS:
        raise ValueError("input too long")
    if "[unreadable]" in text:
        raise ValueError("unreadable")
    amounts = DOLLAR_AMOUNT.findall(text)
    return {
        "service_lines": [
            {"line_number": int(number)} for number in LINE_HEADING.findall(text)
        ],
        "total_due": float(amounts[-1].replace(",", "")) if amounts else None,
    }


@dataclass(frozen=True)
class PromptedExtractor:
    """Extractor that wraps any function taking a prompt and returning a language model's response."""

    complete: Callable[[str], str]

    def __call__(
        self, text: str, schema: Mapping[str, Any], instructions: str
    ) -> dict[str, Any]:
        response = self.complete(
            PROMPT.format(
                instructions=instructions, schema=json.dumps(schema), text=text
            )
        )
        if "{" not in response:
            raise ValueError("the answer holds no JSON object")
        values, _ = json.JSONDecoder().raw_decode(response, response.index("{"))
        return values
