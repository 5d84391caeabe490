WITH requests AS $requested_intervals, remaining AS (
    SELECT * FROM raw_events
    ANTI JOIN requests ON invoice_timestamp >= interval_start AND invoice_timestamp < interval_end
), loaded AS (
    SELECT * FROM $file_rows f
    SEMI JOIN requests ON invoice_timestamp >= interval_start AND invoice_timestamp < interval_end
    WHERE event_id NOT IN (SELECT event_id FROM remaining)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY org_invoice_timestamp, line_no) = 1
), reloaded AS (
    SELECT * FROM remaining UNION ALL BY NAME SELECT * FROM loaded
), cells AS (
    SELECT *, false AS is_new FROM $warehouse_cells
    UNION ALL
    SELECT *, true FROM (WITH raw_events AS (FROM reloaded) FROM $warehouse_cells)
), compared AS (
    SELECT table_name, customer_id, stock_code, order_date, name, place,
           bool_or(NOT is_new) AS was, bool_or(is_new) AS remains,
           min(value) FILTER (is_new) IS DISTINCT FROM min(value) FILTER (NOT is_new) AS differs
    FROM cells GROUP BY ALL
)
SELECT table_name, customer_id, stock_code, order_date,
       CASE WHEN NOT was THEN 'inserted' WHEN NOT remains THEN 'deleted' ELSE 'updated' END AS action,
       if(was AND remains, string_agg(name, ',' ORDER BY place), NULL) AS changed_columns
FROM compared WHERE differs
GROUP BY table_name, customer_id, stock_code, order_date, was, remains
