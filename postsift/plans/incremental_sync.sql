-- After the whole table has streamed: every landed row as often as landed.
SELECT * FROM export_rows
