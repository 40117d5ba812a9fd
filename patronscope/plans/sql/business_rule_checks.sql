-- records breaking customer business rules (rules without breaks left out)
WITH v AS (SELECT orders_12m AS o, (CASE WHEN regexp_matches(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g') AS DOUBLE) WHEN regexp_matches(lower(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$') THEN CASE WHEN starts_with(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) AS s, session_count AS sc, clicks AS c,
  (CASE WHEN regexp_matches(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g') AS DOUBLE) WHEN regexp_matches(lower(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$') THEN CASE WHEN starts_with(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) AS car, (CASE WHEN regexp_matches(regexp_replace(trim(age), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trim(age), '[%,£$€]', '', 'g') AS DOUBLE) WHEN regexp_matches(lower(regexp_replace(trim(age), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$') THEN CASE WHEN starts_with(regexp_replace(trim(age), '[%,£$€]', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) AS a, refund_count AS r FROM shopper_profiles),
x AS (
  SELECT 'freq0_money' AS rule, 'orders_12m' AS column_name, 'total_spend' AS other_column, count(*) FILTER (WHERE o = 0 AND s > 0) AS n_rows, true AS listed FROM v
  UNION ALL SELECT 'session0_click', 'session_count', 'clicks', count(*) FILTER (WHERE sc = 0 AND c > 0), true FROM v
  UNION ALL SELECT 'cart_rate_range', 'cart_abandon_rate', NULL, count(*) FILTER (WHERE car < 0 OR car > 100), true FROM v
  UNION ALL SELECT 'age_range', 'age', NULL, count(*) FILTER (WHERE a < 0 OR a > 120), true FROM v
  UNION ALL SELECT 'negative_spend', 'total_spend', NULL, count(*) FILTER (WHERE s < 0), true FROM v
  UNION ALL SELECT 'returns_gt_orders', 'refund_count', 'orders_12m', count(*) FILTER (WHERE r > o), count(*) FILTER (WHERE r > 0 AND o >= 0) > 0 FROM v)
SELECT rule, column_name, other_column, n_rows FROM x WHERE listed AND n_rows > 0
