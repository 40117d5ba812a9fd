-- numeric description of every numeric column of current customers
WITH d AS (SELECT DISTINCT * FROM shopper_profiles),
cur AS (SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST, postcode DESC NULLS LAST, country DESC NULLS LAST, income_band DESC NULLS LAST, tier_level DESC NULLS LAST, signup_date DESC NULLS LAST, total_spend DESC NULLS LAST, orders_12m DESC NULLS LAST, days_since_last_order DESC NULLS LAST, refund_count DESC NULLS LAST, session_count DESC NULLS LAST, clicks DESC NULLS LAST, page_views DESC NULLS LAST, email_open_rate DESC NULLS LAST, cart_abandon_rate DESC NULLS LAST, loyalty_points DESC NULLS LAST, complaint_count DESC NULLS LAST, satisfaction_score DESC NULLS LAST, price_sensitivity DESC NULLS LAST, acquisition_channel DESC NULLS LAST, campaign_code DESC NULLS LAST, campaign_cost DESC NULLS LAST, marketing_opt_in DESC NULLS LAST, legacy_segment_code DESC NULLS LAST, feedback_text DESC NULLS LAST, responded DESC NULLS LAST) rn FROM d) WHERE rn = 1)
SELECT 'orders_12m' AS column_name, count(orders_12m) AS n, round(avg(orders_12m), 2) AS mean, CASE WHEN count(orders_12m) >= 2 THEN round(stddev_samp(orders_12m), 2) END AS std,
  round(min(orders_12m), 2) AS min, round(quantile_cont(orders_12m, 0.25), 2) AS q25, round(quantile_cont(orders_12m, 0.5), 2) AS q50, round(quantile_cont(orders_12m, 0.75), 2) AS q75, round(max(orders_12m), 2) AS max FROM cur
UNION ALL SELECT 'days_since_last_order' AS column_name, count(days_since_last_order) AS n, round(avg(days_since_last_order), 2) AS mean, CASE WHEN count(days_since_last_order) >= 2 THEN round(stddev_samp(days_since_last_order), 2) END AS std,
  round(min(days_since_last_order), 2) AS min, round(quantile_cont(days_since_last_order, 0.25), 2) AS q25, round(quantile_cont(days_since_last_order, 0.5), 2) AS q50, round(quantile_cont(days_since_last_order, 0.75), 2) AS q75, round(max(days_since_last_order), 2) AS max FROM cur
UNION ALL SELECT 'refund_count' AS column_name, count(refund_count) AS n, round(avg(refund_count), 2) AS mean, CASE WHEN count(refund_count) >= 2 THEN round(stddev_samp(refund_count), 2) END AS std,
  round(min(refund_count), 2) AS min, round(quantile_cont(refund_count, 0.25), 2) AS q25, round(quantile_cont(refund_count, 0.5), 2) AS q50, round(quantile_cont(refund_count, 0.75), 2) AS q75, round(max(refund_count), 2) AS max FROM cur
UNION ALL SELECT 'session_count' AS column_name, count(session_count) AS n, round(avg(session_count), 2) AS mean, CASE WHEN count(session_count) >= 2 THEN round(stddev_samp(session_count), 2) END AS std,
  round(min(session_count), 2) AS min, round(quantile_cont(session_count, 0.25), 2) AS q25, round(quantile_cont(session_count, 0.5), 2) AS q50, round(quantile_cont(session_count, 0.75), 2) AS q75, round(max(session_count), 2) AS max FROM cur
UNION ALL SELECT 'clicks' AS column_name, count(clicks) AS n, round(avg(clicks), 2) AS mean, CASE WHEN count(clicks) >= 2 THEN round(stddev_samp(clicks), 2) END AS std,
  round(min(clicks), 2) AS min, round(quantile_cont(clicks, 0.25), 2) AS q25, round(quantile_cont(clicks, 0.5), 2) AS q50, round(quantile_cont(clicks, 0.75), 2) AS q75, round(max(clicks), 2) AS max FROM cur
UNION ALL SELECT 'page_views' AS column_name, count(page_views) AS n, round(avg(page_views), 2) AS mean, CASE WHEN count(page_views) >= 2 THEN round(stddev_samp(page_views), 2) END AS std,
  round(min(page_views), 2) AS min, round(quantile_cont(page_views, 0.25), 2) AS q25, round(quantile_cont(page_views, 0.5), 2) AS q50, round(quantile_cont(page_views, 0.75), 2) AS q75, round(max(page_views), 2) AS max FROM cur
UNION ALL SELECT 'loyalty_points' AS column_name, count(loyalty_points) AS n, round(avg(loyalty_points), 2) AS mean, CASE WHEN count(loyalty_points) >= 2 THEN round(stddev_samp(loyalty_points), 2) END AS std,
  round(min(loyalty_points), 2) AS min, round(quantile_cont(loyalty_points, 0.25), 2) AS q25, round(quantile_cont(loyalty_points, 0.5), 2) AS q50, round(quantile_cont(loyalty_points, 0.75), 2) AS q75, round(max(loyalty_points), 2) AS max FROM cur
UNION ALL SELECT 'complaint_count' AS column_name, count(complaint_count) AS n, round(avg(complaint_count), 2) AS mean, CASE WHEN count(complaint_count) >= 2 THEN round(stddev_samp(complaint_count), 2) END AS std,
  round(min(complaint_count), 2) AS min, round(quantile_cont(complaint_count, 0.25), 2) AS q25, round(quantile_cont(complaint_count, 0.5), 2) AS q50, round(quantile_cont(complaint_count, 0.75), 2) AS q75, round(max(complaint_count), 2) AS max FROM cur
UNION ALL SELECT 'satisfaction_score' AS column_name, count(satisfaction_score) AS n, round(avg(satisfaction_score), 2) AS mean, CASE WHEN count(satisfaction_score) >= 2 THEN round(stddev_samp(satisfaction_score), 2) END AS std,
  round(min(satisfaction_score), 2) AS min, round(quantile_cont(satisfaction_score, 0.25), 2) AS q25, round(quantile_cont(satisfaction_score, 0.5), 2) AS q50, round(quantile_cont(satisfaction_score, 0.75), 2) AS q75, round(max(satisfaction_score), 2) AS max FROM cur
UNION ALL SELECT 'campaign_cost' AS column_name, count(campaign_cost) AS n, round(avg(campaign_cost), 2) AS mean, CASE WHEN count(campaign_cost) >= 2 THEN round(stddev_samp(campaign_cost), 2) END AS std,
  round(min(campaign_cost), 2) AS min, round(quantile_cont(campaign_cost, 0.25), 2) AS q25, round(quantile_cont(campaign_cost, 0.5), 2) AS q50, round(quantile_cont(campaign_cost, 0.75), 2) AS q75, round(max(campaign_cost), 2) AS max FROM cur
