-- duplicated identifiers per id column (null counted as a value) and the primary id per table
WITH s AS (
  SELECT 'shopper_profiles' AS dataset, 'customer_id' AS column_name, count(*) AS n_rows, count(DISTINCT customer_id) AS n_distinct, max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS z FROM shopper_profiles
  UNION ALL SELECT 'account_book', 'account_id', count(*), count(DISTINCT account_id), max(CASE WHEN account_id IS NULL THEN 1 ELSE 0 END) FROM account_book
  UNION ALL SELECT 'touchpoints', 'touch_id', count(*), count(DISTINCT touch_id), max(CASE WHEN touch_id IS NULL THEN 1 ELSE 0 END) FROM touchpoints
  UNION ALL SELECT 'touchpoints', 'customer_id', count(*), count(DISTINCT customer_id), max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) FROM touchpoints),
d AS (SELECT dataset, column_name, n_rows, n_rows - n_distinct - z AS duplicated, n_distinct FROM s)
SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY duplicated, n_distinct DESC, column_name) = 1 AS is_primary FROM d
