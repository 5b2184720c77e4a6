SELECT * FROM $failures WHERE ts_utc >= DATE '2000-01-01' AND ts_utc < DATE '2025-01-01'
