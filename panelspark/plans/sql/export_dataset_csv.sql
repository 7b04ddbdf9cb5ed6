SELECT * FROM all_rows
