-- consumer, business or mixed dataset from distinct mapped roles
WITH e AS (SELECT DISTINCT * FROM role_overrides),
l AS (SELECT dataset, lower(trim(column_name)) AS column_name, role, polarity, edited_at,
             row_number() OVER (PARTITION BY dataset, lower(trim(column_name)) ORDER BY edited_at DESC) AS rn FROM e),
m AS (SELECT dataset, column_name, role, polarity, edited_at FROM l WHERE rn = 1 AND role IS NOT NULL AND role <> 'ignore'),
s AS (SELECT dataset, CAST(count(DISTINCT role) FILTER (WHERE role IN ('company_id', 'account_id', 'industry', 'company_size', 'annual_revenue', 'employee_count', 'department', 'job_title', 'seniority', 'decision_role', 'technology_stack', 'contract_value', 'renewal_date', 'account_health')) AS INTEGER) AS b2b_signals,
             CAST(count(DISTINCT role) FILTER (WHERE role IN ('age', 'gender', 'income', 'education', 'occupation', 'marital_status', 'household_structure', 'life_stage', 'socioeconomic_status', 'country', 'region', 'city', 'postcode', 'geographic_area', 'urban_rural', 'language', 'climate_or_environment', 'interest', 'lifestyle', 'values_attitudes', 'motivation', 'pain_point', 'benefit_sought', 'price_sensitivity', 'brand_affinity', 'innovation_adoption', 'satisfaction', 'nps', 'monetary_value', 'purchase_frequency', 'recency', 'avg_order_value', 'profitability', 'clv_or_ltv', 'loyalty', 'subscription', 'tenure', 'product_usage', 'product_interest', 'category_preference', 'engagement', 'session_activity', 'page_view', 'click_activity', 'email_engagement', 'social_engagement', 'app_engagement', 'funnel_stage', 'conversion_or_response', 'campaign_exposure', 'promotion_usage', 'channel', 'device_platform', 'risk_or_friction', 'cart_abandonment', 'churn_indicator', 'return_refund', 'complaint_support', 'cancellation', 'unsubscribe', 'failed_payment', 'negative_feedback', 'customer_id', 'household_id')) AS INTEGER) AS b2c_signals FROM m GROUP BY dataset)
SELECT dataset, b2b_signals, b2c_signals,
  CASE WHEN b2b_signals > 0 AND b2c_signals >= 3 THEN 'mixed_b2b_b2c' WHEN b2b_signals >= 2 THEN 'b2b' ELSE 'b2c' END AS mode,
  round(greatest(b2b_signals, b2c_signals) / greatest(b2b_signals + b2c_signals, 1), 2) AS confidence FROM s
