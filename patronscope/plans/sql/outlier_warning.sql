-- numeric columns with more than 2% of values beyond 3 IQR of the quartiles
WITH d AS (SELECT DISTINCT * FROM shopper_profiles),
cur AS (SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST, postcode DESC NULLS LAST, country DESC NULLS LAST, income_band DESC NULLS LAST, tier_level DESC NULLS LAST, signup_date DESC NULLS LAST, total_spend DESC NULLS LAST, orders_12m DESC NULLS LAST, days_since_last_order DESC NULLS LAST, refund_count DESC NULLS LAST, session_count DESC NULLS LAST, clicks DESC NULLS LAST, page_views DESC NULLS LAST, email_open_rate DESC NULLS LAST, cart_abandon_rate DESC NULLS LAST, loyalty_points DESC NULLS LAST, complaint_count DESC NULLS LAST, satisfaction_score DESC NULLS LAST, price_sensitivity DESC NULLS LAST, acquisition_channel DESC NULLS LAST, campaign_code DESC NULLS LAST, campaign_cost DESC NULLS LAST, marketing_opt_in DESC NULLS LAST, legacy_segment_code DESC NULLS LAST, feedback_text DESC NULLS LAST, responded DESC NULLS LAST) rn FROM d) WHERE rn = 1),
q AS (SELECT quantile_cont(orders_12m, 0.25) AS a0, quantile_cont(orders_12m, 0.75) AS b0, quantile_cont(days_since_last_order, 0.25) AS a1, quantile_cont(days_since_last_order, 0.75) AS b1, quantile_cont(refund_count, 0.25) AS a2, quantile_cont(refund_count, 0.75) AS b2, quantile_cont(session_count, 0.25) AS a3, quantile_cont(session_count, 0.75) AS b3, quantile_cont(clicks, 0.25) AS a4, quantile_cont(clicks, 0.75) AS b4, quantile_cont(page_views, 0.25) AS a5, quantile_cont(page_views, 0.75) AS b5, quantile_cont(loyalty_points, 0.25) AS a6, quantile_cont(loyalty_points, 0.75) AS b6, quantile_cont(complaint_count, 0.25) AS a7, quantile_cont(complaint_count, 0.75) AS b7, quantile_cont(satisfaction_score, 0.25) AS a8, quantile_cont(satisfaction_score, 0.75) AS b8, quantile_cont(campaign_cost, 0.25) AS a9, quantile_cont(campaign_cost, 0.75) AS b9 FROM cur),
o AS (SELECT 'orders_12m' AS column_name, count(*) FILTER (WHERE orders_12m < q.a0 - 3 * (q.b0 - q.a0) OR orders_12m > q.b0 + 3 * (q.b0 - q.a0)) / count(orders_12m) AS outlier_share, any_value(q.b0 - q.a0) AS iqr FROM cur, q
UNION ALL SELECT 'days_since_last_order' AS column_name, count(*) FILTER (WHERE days_since_last_order < q.a1 - 3 * (q.b1 - q.a1) OR days_since_last_order > q.b1 + 3 * (q.b1 - q.a1)) / count(days_since_last_order) AS outlier_share, any_value(q.b1 - q.a1) AS iqr FROM cur, q
UNION ALL SELECT 'refund_count' AS column_name, count(*) FILTER (WHERE refund_count < q.a2 - 3 * (q.b2 - q.a2) OR refund_count > q.b2 + 3 * (q.b2 - q.a2)) / count(refund_count) AS outlier_share, any_value(q.b2 - q.a2) AS iqr FROM cur, q
UNION ALL SELECT 'session_count' AS column_name, count(*) FILTER (WHERE session_count < q.a3 - 3 * (q.b3 - q.a3) OR session_count > q.b3 + 3 * (q.b3 - q.a3)) / count(session_count) AS outlier_share, any_value(q.b3 - q.a3) AS iqr FROM cur, q
UNION ALL SELECT 'clicks' AS column_name, count(*) FILTER (WHERE clicks < q.a4 - 3 * (q.b4 - q.a4) OR clicks > q.b4 + 3 * (q.b4 - q.a4)) / count(clicks) AS outlier_share, any_value(q.b4 - q.a4) AS iqr FROM cur, q
UNION ALL SELECT 'page_views' AS column_name, count(*) FILTER (WHERE page_views < q.a5 - 3 * (q.b5 - q.a5) OR page_views > q.b5 + 3 * (q.b5 - q.a5)) / count(page_views) AS outlier_share, any_value(q.b5 - q.a5) AS iqr FROM cur, q
UNION ALL SELECT 'loyalty_points' AS column_name, count(*) FILTER (WHERE loyalty_points < q.a6 - 3 * (q.b6 - q.a6) OR loyalty_points > q.b6 + 3 * (q.b6 - q.a6)) / count(loyalty_points) AS outlier_share, any_value(q.b6 - q.a6) AS iqr FROM cur, q
UNION ALL SELECT 'complaint_count' AS column_name, count(*) FILTER (WHERE complaint_count < q.a7 - 3 * (q.b7 - q.a7) OR complaint_count > q.b7 + 3 * (q.b7 - q.a7)) / count(complaint_count) AS outlier_share, any_value(q.b7 - q.a7) AS iqr FROM cur, q
UNION ALL SELECT 'satisfaction_score' AS column_name, count(*) FILTER (WHERE satisfaction_score < q.a8 - 3 * (q.b8 - q.a8) OR satisfaction_score > q.b8 + 3 * (q.b8 - q.a8)) / count(satisfaction_score) AS outlier_share, any_value(q.b8 - q.a8) AS iqr FROM cur, q
UNION ALL SELECT 'campaign_cost' AS column_name, count(*) FILTER (WHERE campaign_cost < q.a9 - 3 * (q.b9 - q.a9) OR campaign_cost > q.b9 + 3 * (q.b9 - q.a9)) / count(campaign_cost) AS outlier_share, any_value(q.b9 - q.a9) AS iqr FROM cur, q)
SELECT column_name, outlier_share FROM o WHERE iqr <> 0 AND outlier_share > 0.02
