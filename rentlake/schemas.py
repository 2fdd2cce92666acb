"""Schema definitions for the source feed and the formatted zone.

Non-nullable fields are *required*. Rows with a null in a required field are reported, never dropped.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()


def _optional_fields(**fields: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in fields.items()]


def _required_fields(**fields: DataType) -> list[StructField]:
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in fields.items()
    ]


def _build_struct(**fields: DataType) -> StructType:
    return StructType(_optional_fields(**fields))


# The 37 fields of a rental listing, with their source types in the daily feed.
FEED_LISTING = _build_struct(
    address=TEXT,
    bathrooms=LONG,
    country=TEXT,
    detailed_type=_build_struct(sub_typology=TEXT, typology=TEXT),
    distance=TEXT,
    district=TEXT,
    exterior=FLAG,
    external_reference=TEXT,
    floor=TEXT,
    has_360=FLAG,
    has_3d_tour=FLAG,
    has_lift=FLAG,
    has_plan=FLAG,
    has_staging=FLAG,
    has_video=FLAG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    municipality=TEXT,
    neighborhood=TEXT,
    new_development=FLAG,
    new_development_finished=FLAG,
    num_photos=LONG,
    operation=TEXT,
    parking_space=_build_struct(
        has_parking_space=FLAG,
        is_parking_space_included_in_price=FLAG,
        parking_space_price=DOUBLE,
    ),
    price=DOUBLE,
    price_by_area=DOUBLE,
    property_code=TEXT,
    property_type=TEXT,
    province=TEXT,
    rooms=LONG,
    show_address=FLAG,
    size=DOUBLE,
    status=TEXT,
    suggested_texts=_build_struct(subtitle=TEXT, title=TEXT),
    thumbnail=TEXT,
    top_new_development=FLAG,
    url=TEXT,
)
LISTING_FIELDS = FEED_LISTING.fieldNames()

SNAPSHOT_FILE = StructType(_optional_fields(row_id=LONG) + FEED_LISTING.fields)
LISTING_ROWS = StructType(
    _optional_fields(row_id=LONG, folder=TEXT, file_name=TEXT) + FEED_LISTING.fields
)
SNAPSHOT_FILES = _build_struct(
    folder=TEXT, file_name=TEXT, arrived_at=TimestampNTZType()
)

# The columns of a yearly building-age file, in file order.
BUILDING_RECORD = _build_struct(
    stated_year=TEXT,
    district_code=TEXT,
    district_name=TEXT,
    neighborhood_code=TEXT,
    neighborhood_name=TEXT,
    census_block=TEXT,
    age=TEXT,
)

# Input tables with a fixed schema. Document tables are omitted because their schema comes from the stored data.
INPUT_TABLES = {
    "listing_rows": LISTING_ROWS,
    "snapshot_files": SNAPSHOT_FILES,
    "building_lines": _build_struct(file_name=TEXT, line_no=LONG, line=TEXT),
    "income_lookup_district": _build_struct(_id=TEXT, neighborhood_id=ArrayType(TEXT)),
    "rent_lookup_district": _build_struct(
        _id=TEXT, di=TEXT, di_n=TEXT, di_re=TEXT, ne_id=ArrayType(TEXT)
    ),
    "income_lookup_neighborhood": _build_struct(
        _id=TEXT,
        neighborhood=TEXT,
        neighborhood_name=TEXT,
        neighborhood_reconciled=TEXT,
    ),
    "rent_lookup_neighborhood": _build_struct(_id=TEXT, ne=TEXT, ne_n=TEXT, ne_re=TEXT),
    "street_lookup": _build_struct(street_id=LONG, street=TEXT, street_name=TEXT),
}

_INT_FIELDS = {"bathrooms", "floor", "num_photos", "rooms"}
LISTING = _build_struct(
    **{
        field.name: INT if field.name in _INT_FIELDS else field.dataType
        for field in FEED_LISTING
    }
)
LISTING_DOCUMENT = StructType(
    _required_fields(_id=TEXT) + _optional_fields(value=ArrayType(LISTING))
)

DISTRICT_LOOKUP = StructType(
    _required_fields(
        _id=TEXT,
        district=TEXT,
        district_name=TEXT,
        district_reconciled=TEXT,
        neighborhood_id=ArrayType(TEXT),
    )
)
NEIGHBORHOOD_LOOKUP = StructType(
    _required_fields(
        _id=TEXT,
        neighborhood=TEXT,
        neighborhood_name=TEXT,
        neighborhood_reconciled=TEXT,
    )
    + _optional_fields(ne=TEXT, ne_n=TEXT, ne_re=TEXT)
)
INCOME = StructType(
    _required_fields(_id=INT, neigh_name=TEXT, district_id=INT, district_name=TEXT)
    + _optional_fields(info=ArrayType(_build_struct(year=INT, pop=INT, rfd=DOUBLE)))
)
BUILDING_AGE = StructType(
    _required_fields(_id=TEXT, neigh_name=TEXT, district_id=TEXT, district_name=TEXT)
    + _optional_fields(info=ArrayType(_build_struct(year=INT, mean_age=DOUBLE)))
)

# The columns that follow the property's _id in the two exploitation tables.
KPI_COLUMNS = [
    "neighborhood_id",
    "price",
    "date",
    "neighborhood_name",
    "latitude",
    "longitude",
    "district_name",
    "income_year",
    "rfd",
    "building_year",
    "mean_age",
]
MODEL_COLUMNS = [
    "size",
    "rooms",
    "bathrooms",
    "latitude",
    "longitude",
    "exterior",
    "floor",
    "has_360",
    "has_3d_tour",
    "has_lift",
    "has_plan",
    "has_staging",
    "has_video",
    "neighborhood_id",
    "num_photos",
    "price",
    "income_year",
    "rfd",
    "building_year",
    "mean_age",
]


def prune_listing_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune a listing document schema to the top-level listing fields referenced by the dotted ``paths``.

    Spark reads every field of an exploded struct once two or more are used, unless the read schema omits the others.
    """
    field_names = {path.split(".")[0] for path in paths}
    listing_schema = StructType(
        [
            field
            for field in schema["value"].dataType.elementType
            if field.name in field_names
        ]
    )
    return StructType([field for field in schema if field.name != "value"]).add(
        "value", ArrayType(listing_schema)
    )
