WITH bounds AS (
    SELECT request_id, list_transform([target_start, target_end], lambda t:
        CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)?')
             THEN try_strptime(replace(t[1:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') END) AS times
    FROM reload_requests
)
SELECT request_id, times[1] AS interval_start, times[2] AS interval_end FROM bounds
