-- mapped fields per profile pillar (latest edit per column, null/ignore roles left out)
WITH e AS (SELECT DISTINCT * FROM role_overrides),
l AS (SELECT dataset, lower(trim(column_name)) AS column_name, role, polarity, edited_at,
             row_number() OVER (PARTITION BY dataset, lower(trim(column_name)) ORDER BY edited_at DESC) AS rn FROM e),
m AS (SELECT dataset, column_name, role, polarity, edited_at FROM l WHERE rn = 1 AND role IS NOT NULL AND role <> 'ignore'),
p AS (SELECT 'Demographic and socioeconomic' AS pillar, unnest(['age', 'gender', 'income', 'education', 'occupation', 'marital_status', 'household_structure', 'life_stage', 'socioeconomic_status']) AS role
UNION ALL SELECT 'Geographic and environmental' AS pillar, unnest(['country', 'region', 'city', 'postcode', 'geographic_area', 'urban_rural', 'language', 'climate_or_environment']) AS role
UNION ALL SELECT 'Psychographic and motivational' AS pillar, unnest(['interest', 'lifestyle', 'values_attitudes', 'motivation', 'pain_point', 'benefit_sought', 'price_sensitivity', 'brand_affinity', 'innovation_adoption', 'satisfaction', 'nps']) AS role
UNION ALL SELECT 'Behavioural, digital and transactional' AS pillar, unnest(['monetary_value', 'purchase_frequency', 'recency', 'avg_order_value', 'profitability', 'clv_or_ltv', 'loyalty', 'subscription', 'tenure', 'product_usage', 'product_interest', 'category_preference', 'engagement', 'session_activity', 'page_view', 'click_activity', 'email_engagement', 'social_engagement', 'app_engagement', 'funnel_stage', 'conversion_or_response', 'campaign_exposure', 'promotion_usage', 'channel', 'device_platform', 'risk_or_friction', 'cart_abandonment', 'churn_indicator', 'return_refund', 'complaint_support', 'cancellation', 'unsubscribe', 'failed_payment', 'negative_feedback']) AS role
UNION ALL SELECT 'B2B firmographic and decision-role' AS pillar, unnest(['company_id', 'account_id', 'industry', 'company_size', 'annual_revenue', 'employee_count', 'department', 'job_title', 'seniority', 'decision_role', 'technology_stack', 'contract_value', 'renewal_date', 'account_health']) AS role)
SELECT m.dataset, p.pillar, m.column_name, m.role FROM m JOIN p USING (role)
