SELECT unnest(generate_series(DATE '2025-03-01', DATE '2025-04-30', INTERVAL 1 DAY))::DATE AS day
