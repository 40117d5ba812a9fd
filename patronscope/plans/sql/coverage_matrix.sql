-- pillar coverage per dataset with depth, score, proxy flag and completeness
WITH e AS (SELECT DISTINCT * FROM role_overrides),
l AS (SELECT dataset, lower(trim(column_name)) AS column_name, role, polarity, edited_at,
             row_number() OVER (PARTITION BY dataset, lower(trim(column_name)) ORDER BY edited_at DESC) AS rn FROM e),
m AS (SELECT dataset, column_name, role, polarity, edited_at FROM l WHERE rn = 1 AND role IS NOT NULL AND role <> 'ignore'),
p AS (SELECT 'Demographic and socioeconomic' AS pillar, unnest(['age', 'gender', 'income', 'education', 'occupation', 'marital_status', 'household_structure', 'life_stage', 'socioeconomic_status']) AS role
UNION ALL SELECT 'Geographic and environmental' AS pillar, unnest(['country', 'region', 'city', 'postcode', 'geographic_area', 'urban_rural', 'language', 'climate_or_environment']) AS role
UNION ALL SELECT 'Psychographic and motivational' AS pillar, unnest(['interest', 'lifestyle', 'values_attitudes', 'motivation', 'pain_point', 'benefit_sought', 'price_sensitivity', 'brand_affinity', 'innovation_adoption', 'satisfaction', 'nps']) AS role
UNION ALL SELECT 'Behavioural, digital and transactional' AS pillar, unnest(['monetary_value', 'purchase_frequency', 'recency', 'avg_order_value', 'profitability', 'clv_or_ltv', 'loyalty', 'subscription', 'tenure', 'product_usage', 'product_interest', 'category_preference', 'engagement', 'session_activity', 'page_view', 'click_activity', 'email_engagement', 'social_engagement', 'app_engagement', 'funnel_stage', 'conversion_or_response', 'campaign_exposure', 'promotion_usage', 'channel', 'device_platform', 'risk_or_friction', 'cart_abandonment', 'churn_indicator', 'return_refund', 'complaint_support', 'cancellation', 'unsubscribe', 'failed_payment', 'negative_feedback']) AS role
UNION ALL SELECT 'B2B firmographic and decision-role' AS pillar, unnest(['company_id', 'account_id', 'industry', 'company_size', 'annual_revenue', 'employee_count', 'department', 'job_title', 'seniority', 'decision_role', 'technology_stack', 'contract_value', 'renewal_date', 'account_health']) AS role),
names(pillar) AS (VALUES ('Demographic and socioeconomic'), ('Geographic and environmental'), ('Psychographic and motivational'), ('Behavioural, digital and transactional'), ('B2B firmographic and decision-role')),
grid AS (SELECT DISTINCT m.dataset, names.pillar FROM m, names),
cnt AS (SELECT m.dataset, p.pillar, count(*) AS n FROM m JOIN p USING (role) GROUP BY ALL),
g AS (SELECT grid.dataset, grid.pillar, CAST(coalesce(cnt.n, 0) AS INTEGER) AS n_fields FROM grid LEFT JOIN cnt USING (dataset, pillar)),
b AS (SELECT dataset, n_fields AS behav FROM g WHERE pillar = 'Behavioural, digital and transactional'),
x AS (SELECT g.*, (g.pillar = 'Psychographic and motivational' AND g.n_fields = 0 AND b.behav > 0) AS proxy_only FROM g JOIN b USING (dataset)),
y AS (SELECT dataset, pillar, n_fields,
  CASE WHEN proxy_only THEN 'proxy only' WHEN n_fields >= 5 THEN 'strong' WHEN n_fields >= 2 THEN 'moderate' WHEN n_fields = 1 THEN 'limited' ELSE 'not available' END AS depth,
  CASE WHEN proxy_only THEN 0.2 WHEN n_fields >= 5 THEN 1.0 WHEN n_fields >= 2 THEN 0.65 WHEN n_fields = 1 THEN 0.35 ELSE 0.0 END AS depth_score, proxy_only FROM x)
SELECT *, round(avg(depth_score) OVER (PARTITION BY dataset) * 100, 1) AS completeness FROM y
