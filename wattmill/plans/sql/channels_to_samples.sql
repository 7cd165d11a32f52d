SELECT * FROM bundle_rows
