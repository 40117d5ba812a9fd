-- behavioural columns that may feed clustering (no targets, no identifiers)
WITH e AS (SELECT DISTINCT * FROM role_overrides),
l AS (SELECT dataset, lower(trim(column_name)) AS column_name, role, polarity, edited_at,
             row_number() OVER (PARTITION BY dataset, lower(trim(column_name)) ORDER BY edited_at DESC) AS rn FROM e),
m AS (SELECT dataset, column_name, role, polarity, edited_at FROM l WHERE rn = 1 AND role IS NOT NULL AND role <> 'ignore')
SELECT dataset, column_name, role FROM m
WHERE role IN ('monetary_value', 'purchase_frequency', 'recency', 'avg_order_value', 'profitability', 'clv_or_ltv', 'loyalty', 'subscription', 'tenure', 'product_usage', 'product_interest', 'category_preference', 'engagement', 'session_activity', 'page_view', 'click_activity', 'email_engagement', 'social_engagement', 'app_engagement', 'funnel_stage', 'conversion_or_response', 'campaign_exposure', 'promotion_usage', 'channel', 'device_platform', 'risk_or_friction', 'cart_abandonment', 'churn_indicator', 'return_refund', 'complaint_support', 'cancellation', 'unsubscribe', 'failed_payment', 'negative_feedback') AND role NOT IN ('binary_target', 'numeric_target') AND role NOT IN ('customer_id', 'household_id', 'account_id', 'company_id')
