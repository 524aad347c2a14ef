SELECT * FROM brewery_bronze WHERE end_timestamp IS NULL
