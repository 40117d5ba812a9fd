-- rate columns mixing 0-1 fractions with 0-100 percentages
WITH v AS (SELECT (CASE WHEN regexp_matches(regexp_replace(trim(email_open_rate), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trim(email_open_rate), '[%,£$€]', '', 'g') AS DOUBLE) WHEN regexp_matches(lower(regexp_replace(trim(email_open_rate), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$') THEN CASE WHEN starts_with(regexp_replace(trim(email_open_rate), '[%,£$€]', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) AS e, (CASE WHEN regexp_matches(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g') AS DOUBLE) WHEN regexp_matches(lower(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$') THEN CASE WHEN starts_with(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) AS c FROM shopper_profiles)
SELECT 'email_open_rate' AS column_name, count(*) FILTER (WHERE e BETWEEN 0 AND 1) AS n_fraction, count(*) FILTER (WHERE e > 1) AS n_above_one,
  count(*) FILTER (WHERE e BETWEEN 0 AND 1) > 0 AND count(*) FILTER (WHERE e > 1) > 0 AS mixed FROM v
UNION ALL SELECT 'cart_abandon_rate', count(*) FILTER (WHERE c BETWEEN 0 AND 1), count(*) FILTER (WHERE c > 1),
  count(*) FILTER (WHERE c BETWEEN 0 AND 1) > 0 AND count(*) FILTER (WHERE c > 1) > 0 FROM v
