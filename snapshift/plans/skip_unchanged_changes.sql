-- The first day's change rows without the rows of ids whose one previous row equals today's.
WITH ch AS ({catalog_daily_load}),
today AS ({catalog_first_day_rows}),
prev AS ({previous_current_rows}),
single AS (SELECT id FROM prev GROUP BY id HAVING count(*) = 1),
same AS (
    SELECT p.id FROM prev p JOIN single USING (id) JOIN today t
      ON t.id = p.id AND t.prod = p.prod AND t."desc" = p."desc" AND t.price = p.price
)
SELECT * FROM ch WHERE id NOT IN (SELECT id FROM same)
