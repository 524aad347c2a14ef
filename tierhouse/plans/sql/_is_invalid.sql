(id IS NULL OR country IS NULL OR state IS NULL OR city IS NULL OR brewery_type IS NULL)
