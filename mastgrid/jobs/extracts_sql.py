"""Reference SQL for the default country's extracts."""

from mastgrid.sql_terms import split_csv_fields

_FIELDS = "radio mcc net area cell unit lon lat range_m samples changeable created updated averagesig".split()

COUNTRY_TILE_EXTRACT = "SELECT * FROM speed_tiles WHERE iso_country = 'BB'"

COUNTRY_TOWER_EXTRACT = f"""
SELECT {", ".join(f"nullif(f[{i}], '') AS {name}" for i, name in enumerate(_FIELDS, start=1))}
FROM (SELECT {split_csv_fields("csv_line")} AS f FROM tower_dump) WHERE f[2] = '342'"""
