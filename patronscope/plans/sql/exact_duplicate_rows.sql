-- rows, distinct rows (nulls equal) and duplicates after null-marker normalisation
WITH n AS (SELECT CASE WHEN trim(customer_id) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE customer_id END AS customer_id, CASE WHEN trim(full_name) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE full_name END AS full_name, CASE WHEN trim(email) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE email END AS email, CASE WHEN trim(phone) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE phone END AS phone, CASE WHEN trim(gender) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE gender END AS gender, CASE WHEN trim(age) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE age END AS age, CASE WHEN trim(city) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE city END AS city, CASE WHEN trim(region) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE region END AS region, CASE WHEN trim(postcode) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE postcode END AS postcode, CASE WHEN trim(country) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE country END AS country, CASE WHEN trim(income_band) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE income_band END AS income_band, CASE WHEN trim(tier_level) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE tier_level END AS tier_level, CASE WHEN trim(signup_date) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE signup_date END AS signup_date, CASE WHEN trim(total_spend) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE total_spend END AS total_spend, orders_12m, days_since_last_order, refund_count, session_count, clicks, page_views,
  CASE WHEN trim(email_open_rate) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE email_open_rate END AS email_open_rate, CASE WHEN trim(cart_abandon_rate) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE cart_abandon_rate END AS cart_abandon_rate, loyalty_points, complaint_count, satisfaction_score,
  CASE WHEN trim(price_sensitivity) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE price_sensitivity END AS price_sensitivity, CASE WHEN trim(acquisition_channel) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE acquisition_channel END AS acquisition_channel, CASE WHEN trim(campaign_code) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE campaign_code END AS campaign_code, campaign_cost,
  CASE WHEN trim(marketing_opt_in) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE marketing_opt_in END AS marketing_opt_in, CASE WHEN trim(legacy_segment_code) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE legacy_segment_code END AS legacy_segment_code, CASE WHEN trim(feedback_text) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE feedback_text END AS feedback_text, CASE WHEN trim(responded) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE responded END AS responded, updated_at FROM shopper_profiles)
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM n)) AS n_distinct_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM n)) AS n_duplicates FROM n
