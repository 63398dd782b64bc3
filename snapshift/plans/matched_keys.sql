-- Previous rows whose id has a first-day row, with old and new texts.
WITH today AS (
{catalog_first_day_rows}
), prev AS (
{previous_current_rows}
)
SELECT p.id, p.prod AS old_prod, p."desc" AS old_desc, p.price AS old_price,
       t.prod AS new_prod, t."desc" AS new_desc, t.price AS new_price,
       (p.prod IS DISTINCT FROM t.prod OR p."desc" IS DISTINCT FROM t."desc" OR p.price IS DISTINCT FROM t.price) AS changed
FROM prev p JOIN today t USING (id)
