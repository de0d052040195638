-- A store holds exactly the rows and columns of the four tables moved into it.
SELECT 'bar_data' AS table_name,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE bar_data)) AS column_names,
       0::BIGINT AS rows_when_new, count(*) AS rows_after_reopen, count(DISTINCT symbol) AS distinct_symbols
FROM bar_data
UNION ALL
SELECT 'tick_data' AS table_name,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE tick_data)) AS column_names,
       0::BIGINT AS rows_when_new, count(*) AS rows_after_reopen, count(DISTINCT symbol) AS distinct_symbols
FROM tick_data
UNION ALL
SELECT 'bar_overview' AS table_name,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE bar_overview)) AS column_names,
       0::BIGINT AS rows_when_new, count(*) AS rows_after_reopen, count(DISTINCT symbol) AS distinct_symbols
FROM bar_overview
UNION ALL
SELECT 'tick_overview' AS table_name,
       (SELECT string_agg(column_name, ',') FROM (DESCRIBE tick_overview)) AS column_names,
       0::BIGINT AS rows_when_new, count(*) AS rows_after_reopen, count(DISTINCT symbol) AS distinct_symbols
FROM tick_overview
