-- negative values in money and count columns (numbers without percent scaling)
SELECT column_name, n_negative, n_negative > 0 AS has_negative FROM (
SELECT 'total_spend' AS column_name, count(*) FILTER (WHERE (CASE WHEN regexp_matches(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g') AS DOUBLE) WHEN regexp_matches(lower(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g')), '^[+-]?(inf|infinity)$') THEN CASE WHEN starts_with(regexp_replace(trim(total_spend), '[%,£$€]', '', 'g'), '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END END) < 0) AS n_negative FROM shopper_profiles
UNION ALL SELECT 'orders_12m', count(*) FILTER (WHERE orders_12m < 0) FROM shopper_profiles
UNION ALL SELECT 'refund_count', count(*) FILTER (WHERE refund_count < 0) FROM shopper_profiles
UNION ALL SELECT 'session_count', count(*) FILTER (WHERE session_count < 0) FROM shopper_profiles
UNION ALL SELECT 'country', count(*) FILTER (WHERE CASE WHEN regexp_matches(regexp_replace(trim(country), '[%,£$€]', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(trim(country), '[%,£$€]', '', 'g') AS DOUBLE) END < 0) FROM shopper_profiles
UNION ALL SELECT 'complaint_count', count(*) FILTER (WHERE complaint_count < 0) FROM shopper_profiles
)
