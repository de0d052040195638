-- One row per required cell that is null, or is an empty symbol.
SELECT DISTINCT seq, batch_id, column_name, if(cell IS NULL, 'null', 'empty') AS problem
FROM (SELECT seq, batch_id, COLUMNS(* EXCLUDE (seq, batch_id, is_stream))::VARCHAR FROM bar_feed)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (seq, batch_id))))
WHERE (cell IS NULL OR column_name = 'symbol' AND cell = '')
