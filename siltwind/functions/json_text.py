"""Strict JSON parsing that nulls out invalid values instead of failing the job."""

import json
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from siltwind.schemas import STRING, record

STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"

# Consumes whole strings and punctuation from the end of the previous match to the next number.
NUMBER_PREFIX_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'


def array_literal(values: Sequence[float], element_type: DataType) -> Column:
    """Build a numeric array from a single literal; ``F.lit`` would create one per element."""
    return F.from_json(F.lit(json.dumps(values)), ArrayType(element_type))


def quote_numbers(body: Column, key: str | None = None) -> Column:
    """Quote all JSON numbers, or only those under ``key``, so ``12.50`` is not read as ``12.5``."""
    prefix = rf'("{key}"\s*+:\s*+)' if key else NUMBER_PREFIX_PATTERN
    return F.regexp_replace(body, prefix + NUMBER_PATTERN, '$1"$2"')


def with_parsed_object(
    df: DataFrame, col_name: str, body: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse ``body`` with ``schema`` into ``col_name``; null unless it is exactly one JSON object.

    A type mismatch nulls only the affected value. ``from_json`` drops an entire array if one
    element has the wrong shape, so the few records it flags as corrupt are normalized through a
    variant and parsed again. Variants cannot hold duplicate keys, so such records fall back to the
    first parse if they are well formed. ``from_json`` also ignores trailing text, so the body is
    wrapped in an array whose second element must parse as a randomly keyed sentinel.
    """
    sentinel = f"end_{uuid4().hex}"
    sentinel_type = MapType(STRING, STRING)
    envelope = F.concat(
        F.lit(f'{{"{sentinel}":['), body, F.lit(f',{{"{sentinel}":{{}}}}]}}')
    )
    element_type = (
        record(*schema, **{sentinel: sentinel_type})
        if isinstance(schema, StructType)
        else schema
    )

    def wrap_schema(dtype: DataType) -> StructType:
        return record(**{sentinel: ArrayType(dtype)})

    def parse_envelope(text: Column, dtype: DataType) -> Column:
        return F.from_json(
            text, record(*wrap_schema(dtype), misfit=STRING), STRICT_OPTIONS
        )

    parsed = F.col(col_name)
    normalized = F.to_json(
        F.try_parse_json(envelope).try_cast(
            _permissive_schema(wrap_schema(element_type))
        )
    )
    is_well_formed = parse_envelope(envelope, record(**{sentinel: sentinel_type}))[
        "misfit"
    ].isNull()
    fallback = F.coalesce(
        parse_envelope(normalized, element_type), F.when(is_well_formed, parsed)
    )
    payload, trailer = (F.get(parsed[sentinel], index) for index in range(2))
    return (
        df.withColumn(col_name, parse_envelope(envelope, element_type))
        .withColumn(
            col_name, F.when(parsed["misfit"].isNull(), parsed).otherwise(fallback)
        )
        .withColumn(col_name, F.when(trailer[sentinel].isNotNull(), payload))
    )


def _permissive_schema(dtype: DataType) -> DataType:
    """Replace every leaf type with ``VariantType``, preserving the nested structure."""
    if isinstance(dtype, StructType):
        return record(
            **{field.name: _permissive_schema(field.dataType) for field in dtype}
        )
    if isinstance(dtype, ArrayType):
        return ArrayType(_permissive_schema(dtype.elementType))
    if isinstance(dtype, MapType):
        return MapType(dtype.keyType, _permissive_schema(dtype.valueType))
    return VariantType()
