"""Cast DataFrames to a declared schema, tolerating schema drift.

A plain cast matches struct fields by position, so it silently swaps the values of reordered fields, and it fails
the job on the first invalid value. These casts match fields by name at every depth and turn invalid values into null.
Nested fields may also be in camel case, such as ``numPhotos`` for ``num_photos``.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from rentlake.functions.numbers import finite_or_null, parse_decimal, parse_integer


def trim_column_names(rows: DataFrame) -> DataFrame:
    """Strip the leading and trailing whitespace that exports often leave in column names."""
    names = [name.strip() for name in rows.columns]
    if len(set(names)) < len(names):
        raise ValueError(f"Column names are ambiguous once trimmed: {rows.columns}.")
    return rows if names == rows.columns else rows.toDF(*names)


def cast_to_schema(
    rows: DataFrame, schema: StructType, add_missing: bool = False
) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types without dropping any rows.

    Undeclared top-level columns are kept, while undeclared nested fields are dropped. Missing nested fields are
    filled with null, as are missing columns if ``add_missing`` is set.
    """
    rows = trim_column_names(rows)
    source_types = {field.name: field.dataType for field in rows.schema}
    return rows.withColumns(
        {
            field.name: cast_value(
                F.col(field.name), source_types.get(field.name), field.dataType
            )
            for field in schema
            if source_types.get(field.name) != field.dataType
            and (add_missing or field.name in source_types)
        }
    )


def cast_value(value: Column, source: DataType | None, target: DataType) -> Column:
    """Cast ``value`` from type ``source`` to ``target``. A ``source`` of ``None`` means the field is missing."""
    if source == target:
        return value
    if isinstance(source, StructType) and isinstance(target, StructType):
        return F.when(
            value.isNotNull(),
            F.struct(*(_cast_field(value, source, field) for field in target)),
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return F.transform(
            value,
            lambda element: cast_value(element, source.elementType, target.elementType),
        )
    if source is None or any(
        isinstance(dtype, (StructType, ArrayType)) for dtype in (source, target)
    ):
        return F.lit(None).cast(target)
    if isinstance(source, StringType) and isinstance(target, IntegralType):
        return parse_integer(value, target.simpleString())
    if isinstance(source, StringType) and isinstance(target, DoubleType):
        return parse_decimal(value)
    if isinstance(source, FractionalType) and isinstance(target, IntegralType):
        # Null out non-finite values first: NaN is common, and a failed cast costs one exception per row.
        value = finite_or_null(value)
    return value.try_cast(target.simpleString())


def to_camel_case_schema(schema: StructType) -> StructType:
    """Convert field names to camel case (``num_photos`` to ``numPhotos``), recursing into nested structs."""
    renamed = StructType()
    for field in schema:
        first, *rest = field.name.split("_")
        dtype = (
            to_camel_case_schema(field.dataType)
            if isinstance(field.dataType, StructType)
            else field.dataType
        )
        renamed.add(first + "".join(word.title() for word in rest), dtype)
    return renamed


def leaf_types(
    dtype: DataType, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], DataType]]:
    """Yield the path and type of every non-struct field, recursing into nested structs."""
    if isinstance(dtype, StructType):
        for field in dtype:
            yield from leaf_types(field.dataType, (*path, field.name))
    else:
        yield path, dtype


def _cast_field(struct_col: Column, source: StructType, target: StructField) -> Column:
    exact_matches = [field for field in source if field.name == target.name]
    camel_case_matches = [
        field for field in source if field.name.lower() == target.name.replace("_", "")
    ]
    match = next(iter(exact_matches + camel_case_matches), None)
    value, dtype = (
        (F.lit(None), None)
        if match is None
        else (struct_col[match.name], match.dataType)
    )
    return cast_value(value, dtype, target.dataType).alias(target.name)
