-- Every day of the default history.
SELECT unnest(generate_series(DATE '2023-09-01', DATE '2026-08-31', INTERVAL 1 DAY))::DATE AS day
