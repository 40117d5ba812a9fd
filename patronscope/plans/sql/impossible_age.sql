-- impossible ages in age columns
WITH v AS (SELECT (CASE WHEN regexp_matches(regexp_replace(trim(age), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trim(age), '[%,£$€]', '', 'g') AS DOUBLE) WHEN regexp_matches(lower(regexp_replace(trim(age), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$') THEN CASE WHEN starts_with(regexp_replace(trim(age), '[%,£$€]', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) AS a FROM shopper_profiles)
SELECT 'age' AS column_name, count(*) FILTER (WHERE a < 0) AS n_below_zero, count(*) FILTER (WHERE a > 120) AS n_above_120,
  count(*) FILTER (WHERE a < 0 OR a > 120) > 0 AS issue FROM v
