SELECT count(*) AS row_count, (SELECT count(*) FROM (DESCRIBE wine))::INTEGER AS column_count
FROM wine
