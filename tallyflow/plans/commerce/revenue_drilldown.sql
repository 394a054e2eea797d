SELECT grouping(event_date, region, item_id)::INT AS rolled_up, event_date, region, item_id,
       count(*) AS purchase_count,
       count(DISTINCT user_id) AS buyer_count,
       coalesce(sum(amount_usd), 0) AS revenue_usd
FROM (SELECT * REPLACE (region_key AS region, coalesce(item_id, 'unknown') AS item_id)
      FROM accepted_records
      WHERE event_type = 'purchase')
GROUP BY CUBE (event_date, region, item_id)
HAVING count(*) > 0
