-- Distinct good stock keys whose dash-joined text equals another key's.
WITH k AS (SELECT DISTINCT f[1] AS store_code, f[2] AS sku FROM ({stock_line_verdicts}) WHERE len(errors) = 0),
j AS (SELECT store_code || '-' || sku AS joined, store_code, sku FROM k)
SELECT joined, store_code, sku FROM j WHERE joined IN (SELECT joined FROM j GROUP BY joined HAVING count(*) > 1)
