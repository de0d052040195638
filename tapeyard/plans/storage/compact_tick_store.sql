-- Compaction changes no tick.
SELECT * FROM tick_data
