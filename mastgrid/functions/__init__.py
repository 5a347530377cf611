"""Column expressions: geometry, distances, map tiles, radio labels and text formats."""
