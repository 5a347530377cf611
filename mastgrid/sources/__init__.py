"""Sources and sinks: CSV, Parquet, GeoJSON, vector tiles, catalog tables and the tower service."""
