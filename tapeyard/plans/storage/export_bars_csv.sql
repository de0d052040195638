-- The export loses nothing.
SELECT * FROM bar_data
