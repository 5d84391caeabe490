-- The lines that a marker of their invoice follows.
SELECT * FROM $first_topic_lines l
WHERE EXISTS (SELECT 1 FROM $markers m WHERE m.invoice_no = l.invoice_no AND m.arrival > l.arrival)
