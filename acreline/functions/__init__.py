"""Column expressions for text, values, file formats, geometry, tiles and calendars."""
