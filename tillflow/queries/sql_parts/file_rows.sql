-- Every dated invoice line as a raw row.
WITH events AS $line_events
SELECT * FROM $as_raw_rows
