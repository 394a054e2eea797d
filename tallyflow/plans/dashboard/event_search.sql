WITH asked AS (
    SELECT *, coalesce(row_limit, 10) AS wanted_rows,
           [lower(word) FOR word IN regexp_extract_all(search_text, '[\p{L}\p{Nd}]+')] AS terms
    FROM dashboard_requests
    WHERE endpoint = 'search'
)
SELECT request_id,
       (row_number() OVER (PARTITION BY request_id ORDER BY event_ts DESC, record_id DESC))::INT
           AS position,
       record_id, e.event_type, event_ts, page, item_id, message
FROM asked JOIN worded_records AS e
  ON list_has_all(words, terms)
 AND event_ts BETWEEN coalesce(range_start, event_ts) AND coalesce(range_end, event_ts)
 AND coalesce(asked.event_type, '') IN ('', e.event_type)
 AND coalesce(asked.region, '') IN ('', e.region)
WHERE len(terms) > 0 AND wanted_rows BETWEEN 1 AND 100
QUALIFY position <= wanted_rows
