"""Assign listings to cells of a latitude/longitude grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["cell_y", "cell_x"]
# At the city's latitude this makes a cell about 430 by 330 metres.
CELLS_PER_DEGREE = 256


def with_map_cell(
    listings: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Add the cell columns, which are null for missing or out-of-range coordinates and the (0, 0) placeholder."""
    lat, lon = F.col("latitude"), F.col("longitude")
    has_valid_coords = (
        lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    )
    cell_indices = (
        F.when(has_valid_coords, F.floor(degrees * cells_per_degree).cast("int"))
        for degrees in (lat, lon)
    )
    return listings.withColumns(dict(zip(CELL_COLUMNS, cell_indices)))
