-- first confirmed column per dataset and analysis role set, and the number of matches
WITH e AS (SELECT DISTINCT * FROM role_overrides),
l AS (SELECT dataset, lower(trim(column_name)) AS column_name, role, polarity, edited_at,
             row_number() OVER (PARTITION BY dataset, lower(trim(column_name)) ORDER BY edited_at DESC) AS rn FROM e),
m AS (SELECT dataset, column_name, role, polarity, edited_at FROM l WHERE rn = 1 AND role IS NOT NULL AND role <> 'ignore'),
rs AS (SELECT 'recency' AS role_set, unnest(['recency']) AS role
       UNION ALL SELECT 'frequency', unnest(['purchase_frequency'])
       UNION ALL SELECT 'monetary', unnest(['monetary_value', 'avg_order_value', 'clv_or_ltv'])
       UNION ALL SELECT 'response', unnest(['conversion_or_response', 'binary_target'])
       UNION ALL SELECT 'segment', unnest(['existing_segment'])),
h AS (SELECT m.dataset, rs.role_set, m.column_name, m.edited_at FROM m JOIN rs USING (role))
SELECT dataset, role_set, arg_min(column_name, (edited_at, column_name)) AS column_name, CAST(count(*) AS INTEGER) AS n_matches FROM h GROUP BY ALL
