-- After append, overwrite, append: every landed row exactly twice.
SELECT * FROM export_rows UNION ALL SELECT * FROM export_rows
