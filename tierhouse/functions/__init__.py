"""Column expressions for text, phone numbers, timestamps, JSON documents and geospatial data."""
