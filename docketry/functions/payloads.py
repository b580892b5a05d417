"""Typed access to extraction payloads.

A payload is a VARIANT in which scalars are wrapped in a `value` object and arrays are not:

    {"error_message": null, "response": {"vin": {"value": "..."}, "service_lines": [{...}]}}

Extractor output may not conform to this schema. A value that does not match its declared type is read as null
without affecting other fields.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.schema import Field, Section

DECIMAL_PATTERN = r"^-?[0-9]+(?:\.[0-9]+)?\z"
INTEGER_PATTERN = r"^-?[0-9]+(?:\.0+)?\z"


@dataclass(frozen=True)
class VariantNode:
    """An object of wrapped fields at `path` in a VARIANT. Path-based access avoids copying subtrees."""

    variant: Column | str
    path: str = "$"

    def cast(self, data_type: str) -> Column:
        """Cast the node to a map or struct, such as a `struct_type`. Returns null if it is not an object."""
        return F.try_variant_get(self.variant, self.path, data_type)

    def items(self, name: str) -> Column:
        """Return the items of the array `name`, or null if it is not an array."""
        return F.try_variant_get(self.variant, f"{self.path}.{name}", "array<variant>")

    def text(self, name: str) -> Column:
        """Return the wrapped value as a string, or null if the field is missing, null or not wrapped."""
        return self._wrapped(name, "string")

    def number_text(self, name: str) -> Column:
        """Return the value as a string if it is a number or a plain decimal string, otherwise null."""
        return F.when(_is_number(self._wrapped(name, "variant")), self.text(name))

    def whole_number(self, name: str) -> Column:
        """Like `number_text`, but return a double, or null if the number has a fractional part."""
        return _parse_integer(self._wrapped(name, "variant"))

    def value(self, field: Field) -> Column:
        """Return the field's value cast to its declared type."""
        return cast_field(self._wrapped(field.name, _read_type(field)), field)

    def _wrapped(self, name: str, data_type: str) -> Column:
        return F.try_variant_get(self.variant, f"{self.path}.{name}.value", data_type)


def struct_type(
    section: Section, path: Sequence[str] = (), ancestor_fields: Sequence[str] = ()
) -> str:
    """Build the DDL type for reading the fields of the section at `path` and its `ancestor_fields` in one pass.

    Numeric fields remain VARIANTs, to be validated by `cast_field`.
    """
    fields = [
        field for field in section.fields if not path or field.name in ancestor_fields
    ]
    field_ddls = [
        f"`{field.name}`: struct<value: {_read_type(field)}>" for field in fields
    ]
    if path:
        field_ddls.append(
            f"`{path[0]}`: array<{struct_type(section.descend(path)[0], path[1:], ancestor_fields)}>"
        )
    return f"struct<{', '.join(field_ddls)}>"


def cast_field(value: Column, field: Field) -> Column:
    """Cast an unwrapped value from a `struct_type` to the field's declared type."""
    if field.type == "integer":
        return _parse_integer(value).try_cast("int")
    if field.type == "number":
        return F.when(_is_number(value), value.try_cast("double"))
    return value


def response(payload: Column | str) -> VariantNode:
    """Return the node containing the record's top-level fields and sections."""
    return VariantNode(payload, "$.response")


def error_message(payload: Column | str) -> Column:
    """Return the error message, or null on success. Any non-null message, including '', indicates a failure."""
    return F.try_variant_get(payload, "$.error_message", "string")


def _read_type(field: Field) -> str:
    return "string" if field.type == "string" else "variant"


def _is_floating(value: Column) -> Column:
    """Return whether the VARIANT is a DOUBLE. Exponents are allowed in doubles but not in numeric strings."""
    return F.schema_of_variant(value) == "DOUBLE"


def _is_number(value: Column) -> Column:
    return value.try_cast("string").rlike(DECIMAL_PATTERN) | _is_floating(value)


def _parse_integer(value: Column) -> Column:
    number = value.try_cast("double")
    is_integer = value.try_cast("string").rlike(INTEGER_PATTERN) | (
        _is_floating(value) & (number == F.rint(number))
    )
    return F.when(is_integer, number)
