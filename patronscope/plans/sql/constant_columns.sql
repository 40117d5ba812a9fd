-- constant (at most one distinct value) and near-constant (top value >= 98% of non-null) columns
WITH s AS (SELECT 'customer_id' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(customer_id) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE customer_id END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'full_name' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(full_name) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE full_name END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'email' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(email) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE email END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'phone' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(phone) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE phone END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'gender' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(gender) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE gender END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'age' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(age) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE age END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'city' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(city) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE city END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'region' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(region) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE region END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'postcode' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(postcode) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE postcode END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'country' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(country) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE country END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'income_band' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(income_band) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE income_band END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'tier_level' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(tier_level) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE tier_level END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'signup_date' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(signup_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE signup_date END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'total_spend' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(total_spend) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE total_spend END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'orders_12m' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT orders_12m AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'days_since_last_order' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT days_since_last_order AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'refund_count' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT refund_count AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'session_count' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT session_count AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'clicks' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT clicks AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'page_views' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT page_views AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'email_open_rate' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(email_open_rate) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE email_open_rate END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'cart_abandon_rate' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(cart_abandon_rate) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE cart_abandon_rate END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'loyalty_points' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT loyalty_points AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'complaint_count' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT complaint_count AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'satisfaction_score' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT satisfaction_score AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'price_sensitivity' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(price_sensitivity) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE price_sensitivity END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'acquisition_channel' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(acquisition_channel) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE acquisition_channel END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'campaign_code' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(campaign_code) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE campaign_code END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'campaign_cost' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT campaign_cost AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'marketing_opt_in' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(marketing_opt_in) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE marketing_opt_in END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'legacy_segment_code' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(legacy_segment_code) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE legacy_segment_code END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'feedback_text' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(feedback_text) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE feedback_text END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'responded' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT CASE WHEN trim(responded) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE responded END AS x FROM shopper_profiles) WHERE x IS NOT NULL)
UNION ALL SELECT 'updated_at' AS column_name, count(DISTINCT x) AS d, count(x) AS k, max(cnt) AS top FROM (SELECT x, count(*) OVER (PARTITION BY x) AS cnt FROM (SELECT updated_at AS x FROM shopper_profiles) WHERE x IS NOT NULL)),
f AS (SELECT column_name, CASE WHEN d <= 1 THEN 'constant' WHEN top / k >= 0.98 THEN 'near_constant' END AS kind,
             CASE WHEN k > 0 THEN top / k END AS top_share FROM s)
SELECT * FROM f WHERE kind IS NOT NULL
