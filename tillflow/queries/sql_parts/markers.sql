SELECT invoice_no, arrival, msg_time FROM $topic_rows
WHERE tag = 'complete' AND invoice_no IS NOT NULL
