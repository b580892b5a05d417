"""Strict JSON parsers.

Spark's built-in parsers stop after the first value and ignore trailing content. These parsers wrap the text in an
array, append a sentinel, and accept the text only if the array has exactly those two items. The sentinel is a hash
of the text, so the input cannot spoof it. Each text is parsed once, in the JVM.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from docketry.functions.arrays import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A VARIANT is limited to 128 MiB and can be several times larger than its JSON text.
VARIANT_SAFE_SIZE = 16 << 20
PAYLOAD_TOO_LARGE_ERROR = "the payload is valid JSON, but too large for a VARIANT"


def parse_fields(text: Column, fields_ddl: str) -> Column:
    """Parse a JSON object into a struct with the fields in `fields_ddl`. Returns null for invalid JSON."""
    parsed = F.from_json(
        _with_sentinel(text),
        f"array<struct<{fields_ddl}, _end: bigint>>",
        STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(items: Column) -> Column:
        return F.when(
            (F.array_size(items) == 2) & (F.get(items, 1)["_end"] == F.xxhash64(text)),
            F.get(items, 0),
        )

    return let(parsed, unwrap_if_valid)


def parse_payload(spark: SparkSession, text: Column) -> Column:
    """Parse JSON into a VARIANT. Returns null for invalid JSON, or an error payload if it exceeds the size limit.

    Enables `spark.sql.variant.allowDuplicateKeys` on the session, since JSON may repeat a key. The last value is kept.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def unwrap_if_valid(items: Column) -> Column:
        has_sentinel = F.try_variant_get(items, "$[1]._end", "bigint") == F.xxhash64(
            text
        )
        is_too_large = (F.octet_length(text) > VARIANT_SAFE_SIZE) & parse_fields(
            text, "_none: int"
        ).isNotNull()
        error_payload = F.to_variant_object(
            F.struct(F.lit(PAYLOAD_TOO_LARGE_ERROR).alias("error_message"))
        )
        return F.when(has_sentinel, F.try_variant_get(items, "$[0]", "variant")).when(
            is_too_large, error_payload
        )

    return let(F.try_parse_json(_with_sentinel(text)), unwrap_if_valid)


def _with_sentinel(text: Column) -> Column:
    return F.concat(
        F.lit("["),
        text,
        F.lit(',{"_end":'),
        F.xxhash64(text).cast("string"),
        F.lit("}]"),
    )
