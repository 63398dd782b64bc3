-- Problems in the declared specs.
WITH s AS (SELECT DISTINCT * FROM column_specs),
per AS (
    SELECT feed, min(position) AS pmin, max(position) AS pmax, count(DISTINCT position) AS pn,
           count(key_order) AS kn, count(DISTINCT key_order) AS kd, min(key_order) AS kmin, max(key_order) AS kmax
    FROM s GROUP BY feed
)
SELECT s.feed, s.column_name, 'duplicate position' AS problem
FROM s JOIN (SELECT feed, position FROM s GROUP BY feed, position HAVING count(*) > 1) USING (feed, position)
UNION ALL
SELECT feed, column_name, 'duplicate column' FROM s GROUP BY feed, column_name HAVING count(DISTINCT position) > 1
UNION ALL
SELECT feed, NULL, 'position gap' FROM per WHERE pmin <> 0 OR pmax <> pn - 1
UNION ALL
SELECT feed, NULL, 'no key column' FROM per WHERE kn = 0
UNION ALL
SELECT feed, NULL, 'key gap' FROM per WHERE kn > 0 AND (kmin <> 1 OR kmax <> kd OR kn <> kd)
UNION ALL
SELECT feed, column_name, 'bad pattern' FROM s
WHERE regexp_full_match(type_word, '(date|timestamp)<.*>')
  AND (regexp_extract(type_word, '^(date|timestamp)<(.*)>$', 2) = ''
       OR (length(type_word) - length(replace(type_word, '''', ''))) % 2 = 1
       OR length(type_word) - length(replace(type_word, '[', '')) <> length(type_word) - length(replace(type_word, ']', '')))
