-- rate text parsed to numbers without the percent scaling
SELECT customer_id, updated_at,
  (CASE WHEN regexp_matches(regexp_replace(trim(email_open_rate), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trim(email_open_rate), '[%,£$€]', '', 'g') AS DOUBLE) WHEN regexp_matches(lower(regexp_replace(trim(email_open_rate), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$') THEN CASE WHEN starts_with(regexp_replace(trim(email_open_rate), '[%,£$€]', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) AS email_open_rate,
  (CASE WHEN regexp_matches(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g') AS DOUBLE) WHEN regexp_matches(lower(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$') THEN CASE WHEN starts_with(regexp_replace(trim(cart_abandon_rate), '[%,£$€]', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) AS cart_abandon_rate
FROM shopper_profiles
