WITH RECURSIVE names AS (
    SELECT DISTINCT stock_code, nullif(translate(trim(description, ' ' || chr(9)),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS name
    FROM raw_events
    WHERE event_type = 'order' AND stock_code IS NOT NULL AND unit_price > 0
), links AS (
    SELECT DISTINCT a.stock_code AS source, b.stock_code AS target
    FROM names a JOIN names b USING (name)
), reach(stock_code, relative) AS (
    SELECT stock_code, stock_code FROM names
    UNION
    SELECT stock_code, target FROM reach JOIN links ON source = reach.relative
)
SELECT stock_code, min(reach.relative) AS family_code, count(DISTINCT reach.relative) AS family_size
FROM reach
GROUP BY stock_code
