CASE WHEN end_date >= start_date THEN (epoch_us(end_date) - epoch_us(start_date)) / 1e6 END
