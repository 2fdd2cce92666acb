"""DuckDB SQL equivalents of the document jobs."""

from rentlake.functions.expressions_sql import decimal, integer
from rentlake.inputs_sql import ARCHIVE

FIX_LISTING_TYPES = f"""
SELECT doc_no, pos, document_id AS _id, property_code, try_cast(trunc(bathrooms) AS INT) AS bathrooms,
       {integer('floor')} AS floor, try_cast(rooms AS INT) AS rooms, try_cast(num_photos AS INT) AS num_photos,
       {decimal('price')} AS price, "distance"::VARCHAR AS "distance", detailed_type.typology,
       detailed_type.sub_typology, suggested_texts.title, parking_space.has_parking_space,
       NULL::DOUBLE AS parking_space_price, NULL::BOOLEAN AS top_new_development
FROM {ARCHIVE}
"""

FIX_INCOME_TYPES = f"""
SELECT try_cast(_id AS INT) AS _id, neigh_name, {integer('district_id')} AS district_id, district_name,
       [IF(e IS NULL, NULL, struct_pack(year := try_cast(e.year AS INT), pop := {integer('e.pop')}, rfd := e.rfd))
        FOR e IN info] AS info
FROM income_docs
"""

FIX_BUILDING_AGE_TYPES = """
SELECT _id, neigh_name, district_id, district_name,
       [IF(e IS NULL, NULL, struct_pack(year := try_cast(e.year AS INT), mean_age := e.mean_age)) FOR e IN info] AS info
FROM building_age_docs
"""

DROP_DUPLICATE_DOCUMENTS = " UNION ALL ".join(f"""
    SELECT '{source}' AS source, _id::VARCHAR AS source_id, neigh_name, district_name, len(info)::INT AS entries, copies
    FROM (SELECT *, count(*) AS copies FROM {source}_docs GROUP BY ALL)
    """ for source in ("income", "building_age"))

FLATTEN_LISTING_DOCUMENTS = f"""
SELECT doc_no, pos, document_id || '_' || property_code AS sighting_id, date, property_code, neighborhood, price, size,
       detailed_type.typology
FROM {ARCHIVE}
"""

CLEANED_ARCHIVE = f"""(
    FROM {ARCHIVE} WHERE property_code IS NOT NULL QUALIFY date = max(date) OVER (PARTITION BY property_code)
)"""

CLEAN_LISTING_DOCUMENTS = f"""
SELECT doc_no, pos, property_code AS _id, date, {decimal('price')} AS price, {integer('floor')} AS floor,
       neighborhood, municipality, url
FROM {CLEANED_ARCHIVE}
"""
