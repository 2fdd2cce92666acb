"""Normalize feed files, whose listing fields use either the declared names or the source's camelCase names.

A single read schema covers both conventions. Columns missing from a file are read as null at no extra cost.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from rentlake.operators.casting import to_camel_case_schema
from rentlake.schemas import FEED_LISTING, LISTING_FIELDS

# Maps declared names to the source's camelCase fields, where the names differ.
_CAMEL_CASE_FIELDS = {
    name: field
    for name, field in zip(LISTING_FIELDS, to_camel_case_schema(FEED_LISTING))
    if name != field.name
}
# Spark fills in a column's default when a file lacks it, which distinguishes a missing column from a null value.
_MISSING_COLUMN_SENTINEL = "'(no such column)'"
_PROPERTY_CODE_EXPR = f"""
    CASE WHEN NOT property_code <=> {_MISSING_COLUMN_SENTINEL} THEN property_code
         WHEN NOT propertyCode <=> {_MISSING_COLUMN_SENTINEL} THEN propertyCode
         ELSE raise_error('A feed file has neither the column property_code nor propertyCode.') END
"""


def add_camel_case_fields(schema: StructType) -> StructType:
    """Extend ``schema`` with the camelCase listing fields, to read files in either naming convention."""
    metadata = {
        name: {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINEL}
        for name in ("property_code", "propertyCode")
    }
    fields = [*schema, *_CAMEL_CASE_FIELDS.values()]
    return StructType(
        [
            StructField(field.name, field.dataType, metadata=metadata.get(field.name))
            for field in fields
        ]
    )


def normalize_field_names(df: DataFrame) -> DataFrame:
    """Coalesce the columns added by :func:`add_camel_case_fields` into their declared counterparts.

    The job fails if a file has no property code column.
    """
    merge_exprs = {
        name: f"coalesce({name}, CAST({field.name} AS {FEED_LISTING[name].dataType.simpleString()}))"
        for name, field in _CAMEL_CASE_FIELDS.items()
    } | {"property_code": _PROPERTY_CODE_EXPR}
    columns = [
        name
        for name in df.columns
        if name not in {field.name for field in _CAMEL_CASE_FIELDS.values()}
    ]
    return df.selectExpr(
        *(
            f"{merge_exprs[name]} AS {name}" if name in merge_exprs else f"`{name}`"
            for name in columns
        )
    )
