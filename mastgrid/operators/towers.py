"""Transformations for tower tables: geometry, radio normalization, filters and site aggregation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, regexp_extract

from mastgrid.functions.binding import with_pushdown_barrier
from mastgrid.functions.geometry import WGS84, point
from mastgrid.functions.measures import all_not_null
from mastgrid.functions.radio import BROADBAND, technology_by_substring, technology
from mastgrid.functions.sphere import has_valid_coordinates
from mastgrid.functions.text import NUMBER, parse_double
from mastgrid.functions.wkb import point_from_wkb, wkb_from_hex
from mastgrid.schemas import NETWORK_COLS, POSITION_COLS

# Reported ranges above this are implausible, so those towers are excluded from coverage.
MAX_RANGE_M = 35_000

# Geometry column names used by loaders, in order of preference.
GEOMETRY_COLUMNS = ("geom", "wkb_geometry")

_WKT_POINT_PATTERN = rf"(?i)^(?:SRID={WGS84};)?POINT ?\( *({NUMBER}) +({NUMBER}) *\)\z"


def with_point_geometry(
    df: DataFrame, x_col: str = "lon", y_col: str = "lat"
) -> DataFrame:
    """Add the point column ``geom``. Rows with a null coordinate are kept with a null ``geom``."""
    return df.withColumn(
        "geom", point(col(x_col).try_cast("double"), col(y_col).try_cast("double"))
    )


def set_srid(df: DataFrame, srid: int = WGS84) -> DataFrame:
    """Set the SRID of ``geom`` without reprojecting its coordinates."""
    return df.withColumn("geom", col("geom").withField("srid", lit(srid)))


def ensure_geometry(df: DataFrame, x_col: str = "lon", y_col: str = "lat") -> DataFrame:
    """Normalize any loader's geometry to a single WGS 84 point column ``geom``.

    Uses ``geom`` if present, otherwise renames ``wkb_geometry``, otherwise builds it from the coordinates. Either
    column may hold point structs, binary WKB, hex-encoded WKB or ``POINT(x y)`` text. Unparseable values become null.
    """
    dtypes = {name.lower(): dtype for name, dtype in df.dtypes}
    source_col = next((name for name in GEOMETRY_COLUMNS if name in dtypes), None)
    if source_col is None:
        return with_point_geometry(df, x_col, y_col)
    df = df.withColumnRenamed(source_col, "geom")
    if dtypes[source_col].startswith("struct"):
        return set_srid(df)
    if dtypes[source_col] == "binary":
        return df.withColumn("geom", point_from_wkb("geom"))
    text_df = df.withColumn("geom", col("geom").cast("string"))
    wkt_coords = (
        parse_double(regexp_extract("geom", _WKT_POINT_PATTERN, group))
        for group in (1, 2)
    )
    return text_df.withColumn("geom", with_pushdown_barrier("geom")).withColumn(
        "geom", coalesce(point_from_wkb(wkb_from_hex("geom")), point(*wkt_coords))
    )


def normalize_radio(towers: DataFrame, loose: bool = False) -> DataFrame:
    """Add each tower's normalized technology as ``radio_norm``.

    By default only nulls are filled, preserving manual corrections. ``loose`` overwrites all values by substring match.
    """
    if loose:
        return towers.withColumn("radio_norm", technology_by_substring())
    existing_cols = ["radio_norm"] if "radio_norm" in towers.columns else []
    return towers.withColumn("radio_norm", coalesce(*existing_cols, technology()))


def filter_radio(
    towers: DataFrame, *labels: str, column: str = "radio_norm"
) -> DataFrame:
    """Filter towers by normalized technology or, with ``column="radio"``, by exact raw label."""
    return towers.where(col(column).isin(*labels))


def filter_mcc(df: DataFrame, mcc: int) -> DataFrame:
    """Filter to one mobile country code. A string column is compared as a string, so ``0342`` does not match 342."""
    is_string = dict(df.dtypes).get("mcc") == "string"
    return df.where(col("mcc") == (str(mcc) if is_string else mcc))


def located_towers(towers: DataFrame) -> DataFrame:
    """Return towers with valid coordinates, adding ``radio_norm``. Falls back to ``geom`` if ``lat`` is absent."""
    if "lat" not in towers.columns and "geom" in towers.columns:
        towers = towers.withColumns({"lat": col("geom.y"), "lon": col("geom.x")})
    return normalize_radio(towers.where(has_valid_coordinates()))


def filter_coverage_towers(towers: DataFrame) -> DataFrame:
    """Return LTE and 5G towers with valid coordinates and a plausible reported range."""
    return filter_radio(located_towers(towers), *BROADBAND).where(
        col("range_m").between(1, MAX_RANGE_M)
    )


def get_coverage_discs(towers: DataFrame) -> DataFrame:
    """Return coverage towers with a non-null network key, renaming ``radio_norm`` to ``technology``."""
    return (
        filter_coverage_towers(towers)
        .where(all_not_null(NETWORK_COLS))
        .withColumnRenamed("radio_norm", "technology")
    )


def label_count_conditions(
    *labels: str, column: str = "radio_norm"
) -> dict[str, Column]:
    """Build conditions for :func:`count_towers_by_site`: ``towers_all``, then one per label, e.g. ``towers_lte``."""
    return {
        "towers_all": lit(True),
        **{f"towers_{label.lower()}": col(column) == label for label in labels},
    }


def count_towers_by_site(
    towers: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per position with the count of towers matching each named condition.

    Pre-aggregating before spatial joins means a default position shared by millions of rows is joined only once.
    """
    return towers.groupBy(*POSITION_COLS).agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
