-- Barcodes on GTIN-typed order lines and on products that are malformed or fail the GS1 check digit.
WITH codes AS (
  SELECT 'order_lines' AS source, line_id AS id, identifier_code AS code
  FROM order_lines WHERE identifier_type IN (SELECT gtin_identifier_type FROM settings)
  UNION ALL
  SELECT 'products', product_id, gtin FROM products
),
t AS (SELECT source, id, code, trim(code, E' \t\n\r') AS c FROM codes),
r AS (
  SELECT source, id, code,
         CASE WHEN code IS NULL OR c = '' THEN 'empty'
              WHEN NOT regexp_full_match(c, '[0-9]+') THEN 'not_digits'
              WHEN length(c) NOT IN (8, 12, 13, 14) THEN 'bad_length'
              WHEN (10 - list_sum(list_transform(range(1, length(c)),
                      lambda i: CAST(substr(c, length(c) - i, 1) AS INTEGER) * CASE WHEN i % 2 = 1 THEN 3 ELSE 1 END)) % 10) % 10
                   <> CAST(substr(c, length(c), 1) AS INTEGER) THEN 'bad_check_digit'
         END AS reason
  FROM t
)
SELECT source, id, code, reason FROM r WHERE reason IS NOT NULL
