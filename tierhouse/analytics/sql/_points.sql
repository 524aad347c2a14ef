SELECT DISTINCT id, latitude, longitude FROM brewery_silver WHERE id IS NOT NULL AND $_is_located
