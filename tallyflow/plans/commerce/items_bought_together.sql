WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS baskets
    FROM (SELECT DISTINCT user_id, session_id, item_id
          FROM user_records
          WHERE event_type = 'purchase' AND session_id IS NOT NULL AND item_id IS NOT NULL)
)
SELECT a.item_id AS item_a, b.item_id AS item_b,
       count(*) AS pair_baskets, a.baskets AS a_baskets, b.baskets AS b_baskets,
       count(*) * (SELECT count(DISTINCT (user_id, session_id)) FROM contents)
           / (a.baskets * b.baskets) AS lift
FROM contents AS a JOIN contents AS b USING (user_id, session_id)
WHERE a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.baskets, b.baskets
HAVING count(*) >= 2
