WITH items AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, region_key AS region, item_id,
           count(*) AS purchase_count, coalesce(sum(amount_usd), 0) AS revenue_usd
    FROM accepted_records
    WHERE event_type = 'purchase' AND item_id IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, region,
       (row_number() OVER (board ORDER BY round(revenue_usd, 2) DESC, item_id))::INT AS position,
       item_id, purchase_count, revenue_usd,
       purchase_count / sum(purchase_count) OVER board AS purchase_share
FROM items
WINDOW board AS (PARTITION BY week_start, region)
QUALIFY position <= 10
