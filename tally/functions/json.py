"""JSON expressions: parsing message payloads with a declared schema, and rendering rows as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_corrupt"


def parse_json_payload(value: str, schema: StructType) -> Column:
    """Bytes (or text) to a struct with the declared fields plus ``_corrupt``.

    Invalid UTF-8 gives null; text that is not a JSON object, or whose fields
    do not fit their declared types, fills ``_corrupt``.  Nothing is inferred.
    """
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType())])
    text = F.when(F.expr(f"is_valid_utf8(`{value}`)"), F.col(value).cast("string"))
    return F.from_json(text, with_corrupt, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def json_ok(parsed: Column) -> Column:
    """True when the payload parsed as a JSON object of the declared shape."""
    return parsed.isNotNull() & parsed.getField(CORRUPT).isNull()


def extract_json_number(col: Column | str, path: str) -> Column:
    """One numeric field of stored JSON text; null when absent or not a number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get_json_object(c, path).try_cast("double")


def to_json_records(df: DataFrame) -> Column:
    """Each row as JSON text with null fields written out."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})
