-- distinct non-null values per column and their ratio to non-null values
WITH s AS (SELECT 'customer_id' AS column_name, count(CASE WHEN trim(customer_id) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE customer_id END) AS n_non_null, count(DISTINCT CASE WHEN trim(customer_id) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE customer_id END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'full_name' AS column_name, count(CASE WHEN trim(full_name) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE full_name END) AS n_non_null, count(DISTINCT CASE WHEN trim(full_name) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE full_name END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'email' AS column_name, count(CASE WHEN trim(email) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE email END) AS n_non_null, count(DISTINCT CASE WHEN trim(email) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE email END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'phone' AS column_name, count(CASE WHEN trim(phone) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE phone END) AS n_non_null, count(DISTINCT CASE WHEN trim(phone) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE phone END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'gender' AS column_name, count(CASE WHEN trim(gender) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE gender END) AS n_non_null, count(DISTINCT CASE WHEN trim(gender) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE gender END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'age' AS column_name, count(CASE WHEN trim(age) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE age END) AS n_non_null, count(DISTINCT CASE WHEN trim(age) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE age END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'city' AS column_name, count(CASE WHEN trim(city) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE city END) AS n_non_null, count(DISTINCT CASE WHEN trim(city) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE city END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'region' AS column_name, count(CASE WHEN trim(region) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE region END) AS n_non_null, count(DISTINCT CASE WHEN trim(region) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE region END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'postcode' AS column_name, count(CASE WHEN trim(postcode) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE postcode END) AS n_non_null, count(DISTINCT CASE WHEN trim(postcode) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE postcode END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'country' AS column_name, count(CASE WHEN trim(country) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE country END) AS n_non_null, count(DISTINCT CASE WHEN trim(country) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE country END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'income_band' AS column_name, count(CASE WHEN trim(income_band) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE income_band END) AS n_non_null, count(DISTINCT CASE WHEN trim(income_band) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE income_band END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'tier_level' AS column_name, count(CASE WHEN trim(tier_level) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE tier_level END) AS n_non_null, count(DISTINCT CASE WHEN trim(tier_level) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE tier_level END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'signup_date' AS column_name, count(CASE WHEN trim(signup_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE signup_date END) AS n_non_null, count(DISTINCT CASE WHEN trim(signup_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE signup_date END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'total_spend' AS column_name, count(CASE WHEN trim(total_spend) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE total_spend END) AS n_non_null, count(DISTINCT CASE WHEN trim(total_spend) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE total_spend END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'orders_12m' AS column_name, count(orders_12m) AS n_non_null, count(DISTINCT orders_12m) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'days_since_last_order' AS column_name, count(days_since_last_order) AS n_non_null, count(DISTINCT days_since_last_order) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'refund_count' AS column_name, count(refund_count) AS n_non_null, count(DISTINCT refund_count) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'session_count' AS column_name, count(session_count) AS n_non_null, count(DISTINCT session_count) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'clicks' AS column_name, count(clicks) AS n_non_null, count(DISTINCT clicks) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'page_views' AS column_name, count(page_views) AS n_non_null, count(DISTINCT page_views) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'email_open_rate' AS column_name, count(CASE WHEN trim(email_open_rate) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE email_open_rate END) AS n_non_null, count(DISTINCT CASE WHEN trim(email_open_rate) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE email_open_rate END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'cart_abandon_rate' AS column_name, count(CASE WHEN trim(cart_abandon_rate) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE cart_abandon_rate END) AS n_non_null, count(DISTINCT CASE WHEN trim(cart_abandon_rate) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE cart_abandon_rate END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'loyalty_points' AS column_name, count(loyalty_points) AS n_non_null, count(DISTINCT loyalty_points) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'complaint_count' AS column_name, count(complaint_count) AS n_non_null, count(DISTINCT complaint_count) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'satisfaction_score' AS column_name, count(satisfaction_score) AS n_non_null, count(DISTINCT satisfaction_score) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'price_sensitivity' AS column_name, count(CASE WHEN trim(price_sensitivity) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE price_sensitivity END) AS n_non_null, count(DISTINCT CASE WHEN trim(price_sensitivity) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE price_sensitivity END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'acquisition_channel' AS column_name, count(CASE WHEN trim(acquisition_channel) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE acquisition_channel END) AS n_non_null, count(DISTINCT CASE WHEN trim(acquisition_channel) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE acquisition_channel END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'campaign_code' AS column_name, count(CASE WHEN trim(campaign_code) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE campaign_code END) AS n_non_null, count(DISTINCT CASE WHEN trim(campaign_code) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE campaign_code END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'campaign_cost' AS column_name, count(campaign_cost) AS n_non_null, count(DISTINCT campaign_cost) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'marketing_opt_in' AS column_name, count(CASE WHEN trim(marketing_opt_in) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE marketing_opt_in END) AS n_non_null, count(DISTINCT CASE WHEN trim(marketing_opt_in) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE marketing_opt_in END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'legacy_segment_code' AS column_name, count(CASE WHEN trim(legacy_segment_code) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE legacy_segment_code END) AS n_non_null, count(DISTINCT CASE WHEN trim(legacy_segment_code) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE legacy_segment_code END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'feedback_text' AS column_name, count(CASE WHEN trim(feedback_text) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE feedback_text END) AS n_non_null, count(DISTINCT CASE WHEN trim(feedback_text) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE feedback_text END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'responded' AS column_name, count(CASE WHEN trim(responded) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE responded END) AS n_non_null, count(DISTINCT CASE WHEN trim(responded) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE responded END) AS unique_count FROM shopper_profiles
UNION ALL SELECT 'updated_at' AS column_name, count(updated_at) AS n_non_null, count(DISTINCT updated_at) AS unique_count FROM shopper_profiles)
SELECT column_name, n_non_null, unique_count, CASE WHEN n_non_null = 0 THEN 0.0 ELSE round(unique_count / n_non_null, 4) END AS unique_ratio FROM s
