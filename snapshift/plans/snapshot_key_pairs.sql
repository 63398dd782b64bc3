-- Previous current rows and first-day rows paired by id, unmatched rows of both sides kept.
WITH prev AS ({previous_current_rows}), today AS ({catalog_first_day_rows})
SELECT coalesce(p.id, t.id) AS id,
       CASE WHEN p.id IS NULL THEN NULL ELSE {'prod': p.prod, 'desc': p."desc", 'price': p.price} END AS old,
       CASE WHEN t.id IS NULL THEN NULL ELSE {'prod': t.prod, 'desc': t."desc", 'price': t.price, 'line_id': t.line_id} END AS new
FROM prev p FULL OUTER JOIN today t ON p.id = t.id
