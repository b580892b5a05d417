"""Declarative configuration for a document type.

A `DocumentKind` defines the record boundary, the record's fields and the output tables.
Extraction rules, the payload schema and the table columns are all derived from it, so supporting a new
document type requires only a new declaration, with no code changes.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

SPARK_TYPES = {"string": "string", "integer": "int", "number": "double"}
# Partition column of incrementally refreshed tables.
BATCH_COLUMN = "ingest_batch"
# Lineage columns that identify a record's source.
RESERVED_COLUMNS = ("path", "source_file", BATCH_COLUMN)


def _validate_name(name: str) -> None:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must start with a letter and hold only letters, digits and underscores"
        )


@dataclass(frozen=True)
class Field:
    """A scalar field of a record.

    The rule-based extractor reads the value after `label` and a colon, from the first capture group of
    `pattern`, or from the section heading if `from_heading` is set. `description` guides other extractors.
    `column` sets the column name in the output tables when it differs from the name in the payload.
    """

    name: str
    type: str = "string"
    label: str | None = None
    description: str | None = None
    pattern: str | None = None
    from_heading: bool = False
    column: str | None = None

    def __post_init__(self) -> None:
        _validate_name(self.name)
        if self.type not in SPARK_TYPES:
            raise ValueError(
                f"{self.name}: type must be one of {sorted(SPARK_TYPES)}, not {self.type!r}"
            )
        if self.label and ":" in self.label:
            raise ValueError(
                f"{self.name}: a label cannot hold a colon; use a pattern instead"
            )
        if self.column_name.lower() in RESERVED_COLUMNS:
            raise ValueError(
                f"{self.name}: the column {self.column_name} is reserved; give the field another"
            )

    @property
    def column_name(self) -> str:
        return self.column or self.name


@dataclass(frozen=True)
class Section:
    """A group of fields: the record itself, or a block that repeats within its parent.

    Each item of a repeating section spans from a text line matching `item_start` to the next match or the
    end of its parent. `position` names the column holding the 1-based item index. With `in_tables`, each
    HTML table row in the parent with one cell per field is also an item, ordered after the text items.
    """

    name: str
    fields: tuple[Field, ...]
    sections: tuple[Section, ...] = ()
    item_start: str | None = None
    position: str | None = None
    description: str | None = None
    in_tables: bool = False

    def __post_init__(self) -> None:
        _validate_name(self.name)
        for attr_name in ("fields", "sections"):
            object.__setattr__(self, attr_name, tuple(getattr(self, attr_name)))
        names = [member.name for member in (*self.fields, *self.sections)]
        if not names or len(set(names)) != len(names):
            raise ValueError(
                f"{self.name}: needs at least one member, and a different name for each"
            )
        if self.in_tables and self.sections:
            raise ValueError(f"{self.name}: a table row cannot hold further sections")

    @property
    def position_column(self) -> str:
        return self.position or f"{self.name}_position"

    def descend(self, path: Sequence[str]) -> list[Section]:
        """Return the nested sections along `path`, outermost first."""
        if not path:
            return []
        for section in self.sections:
            if section.name == path[0]:
                return [section, *section.descend(path[1:])]
        raise KeyError(f"{self.name} has no section {path[0]!r}")

    def changed(
        self, path: Sequence[str], extra_fields: Sequence[Field] = (), **attributes: Any
    ) -> Section:
        """Return a copy with `extra_fields` appended and `attributes` overridden in the section at `path`."""
        if not path:
            return replace(self, fields=(*self.fields, *extra_fields), **attributes)
        updated = self.descend(path)[0].changed(path[1:], extra_fields, **attributes)
        return replace(
            self,
            sections=tuple(
                updated if child.name == path[0] else child for child in self.sections
            ),
        )

    def descendants(self) -> list[Section]:
        """Return all nested sections, depth first."""
        return [
            section
            for child in self.sections
            for section in (child, *child.descendants())
        ]

    def to_dict(self) -> dict[str, Any]:
        """Serialize names, types and descriptions in the JSON Schema style passed to custom extractors."""

        def with_description(
            member: Field | Section, spec: dict[str, Any]
        ) -> dict[str, Any]:
            return (
                {**spec, "description": member.description}
                if member.description
                else spec
            )

        properties = {
            field.name: with_description(field, {"type": field.type})
            for field in self.fields
        }
        for section in self.sections:
            items = {"type": "object", "properties": section.to_dict()}
            properties[section.name] = with_description(
                section, {"type": "array", "items": items}
            )
        return properties

    @classmethod
    def from_dict(
        cls, properties: Mapping[str, Any], name: str = "record", **attributes: Any
    ) -> Section:
        """Build a section from the `to_dict` format. Extra keys set the attributes of the same name."""
        fields, sections = [], []
        for member_name, spec in properties.items():
            if spec.get("type") == "array":
                extra_attrs = {
                    key: value
                    for key, value in spec.items()
                    if key not in ("type", "items")
                }
                sections.append(
                    cls.from_dict(
                        spec["items"]["properties"], member_name, **extra_attrs
                    )
                )
            else:
                fields.append(Field(member_name, **spec))
        return cls(name, tuple(fields), tuple(sections), **attributes)


@dataclass(frozen=True)
class RecordBoundary:
    """The rule for splitting a document into records.

    An element of `marker_type` whose content matches `pattern` (a Java regex) is a record marker, and the
    first capture group is the record number. Untyped elements and those in `dropped_types` are excluded
    from all records. `key` and `content` name the record number and record text columns.
    """

    pattern: str
    key: str = "record_number"
    content: str = "record_content"
    marker_type: str = "text"
    dropped_types: Sequence[str] = ("page_footer",)


@dataclass(frozen=True)
class Expectation:
    """A row-level data quality check written in SQL. Rows where the condition is null are skipped, not failed."""

    name: str
    condition: str


@dataclass(frozen=True)
class Reconciliation:
    """A check that a record's `total` (0 if missing) is within `tolerance` of the sum of `amount` over `section`."""

    total: str
    section: str
    amount: str
    tolerance: float = 0


@dataclass(frozen=True)
class OutputTable:
    """A flattened table with one row per item of `section`, or one per record if `section` is empty.

    `carry` lists fields of ancestor sections to repeat on each row. `positions` adds the item index at each
    nesting level, and `source_file` adds the record's source file. With `keep_failed`, records whose
    extraction failed are published with empty fields instead of being dropped.

    Rows that fail any of the `expectations` are routed to `<name>_quarantine` instead. Records that fail the
    `review` reconciliation are still published, and are also listed in `<name>_review`.
    """

    name: str
    comment: str
    section: Sequence[str] = ()
    carry: Sequence[str] = ()
    positions: bool = False
    source_file: bool = False
    keep_failed: bool = False
    expectations: Sequence[Expectation] = ()
    review: Reconciliation | None = None

    @classmethod
    def from_dict(cls, spec: Mapping[str, Any]) -> OutputTable:
        expectations = tuple(
            Expectation(**rule) for rule in spec.get("expectations", ())
        )
        review = Reconciliation(**spec["review"]) if spec.get("review") else None
        return cls(**{**spec, "expectations": expectations, "review": review})


@dataclass(frozen=True)
class DocumentKind:
    """The full job configuration for one document type. `prefix` is the name prefix of its intermediate tables."""

    prefix: str
    boundary: RecordBoundary
    schema: Section
    outputs: tuple[OutputTable, ...]
    instructions: str = ""

    def __post_init__(self) -> None:
        _validate_name(self.prefix)
        for output in self.outputs:
            ancestors = [self.schema, *self.schema.descend(output.section)][:-1]
            unknown_fields = set(output.carry) - {
                field.name for section in ancestors for field in section.fields
            }
            if unknown_fields:
                raise ValueError(
                    f"{output.name}: no enclosing section has the fields {sorted(unknown_fields)}"
                )

    @property
    def parsed_table(self) -> str:
        return f"{self.prefix}_documents_parsed"

    @property
    def record_table(self) -> str:
        return f"{self.prefix}_elements_chunked"

    @property
    def payload_table(self) -> str:
        return f"{self.prefix}_extracted"

    @property
    def withdrawn_table(self) -> str:
        return f"{self.prefix}_withdrawn"

    def output(self, name: str) -> OutputTable:
        return {output.name: output for output in self.outputs}[name]

    def with_source_files(self) -> DocumentKind:
        """Return a copy with `source_file` on every output table, to disambiguate record numbers across files."""
        return replace(
            self,
            outputs=tuple(replace(output, source_file=True) for output in self.outputs),
        )

    @classmethod
    def from_dict(cls, spec: Mapping[str, Any]) -> DocumentKind:
        """Build a `DocumentKind` from a parsed JSON declaration."""
        return cls(
            prefix=spec["prefix"],
            boundary=RecordBoundary(**spec["boundary"]),
            schema=Section.from_dict(spec["schema"]),
            outputs=tuple(map(OutputTable.from_dict, spec["outputs"])),
            instructions=spec.get("instructions", ""),
        )
