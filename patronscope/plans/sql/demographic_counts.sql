-- top 15 values (null counted) of each demographic field of current customers
WITH d AS (SELECT DISTINCT * FROM shopper_profiles),
cur AS (SELECT * FROM (SELECT d.*, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST, postcode DESC NULLS LAST, country DESC NULLS LAST, income_band DESC NULLS LAST, tier_level DESC NULLS LAST, signup_date DESC NULLS LAST, total_spend DESC NULLS LAST, orders_12m DESC NULLS LAST, days_since_last_order DESC NULLS LAST, refund_count DESC NULLS LAST, session_count DESC NULLS LAST, clicks DESC NULLS LAST, page_views DESC NULLS LAST, email_open_rate DESC NULLS LAST, cart_abandon_rate DESC NULLS LAST, loyalty_points DESC NULLS LAST, complaint_count DESC NULLS LAST, satisfaction_score DESC NULLS LAST, price_sensitivity DESC NULLS LAST, acquisition_channel DESC NULLS LAST, campaign_code DESC NULLS LAST, campaign_cost DESC NULLS LAST, marketing_opt_in DESC NULLS LAST, legacy_segment_code DESC NULLS LAST, feedback_text DESC NULLS LAST, responded DESC NULLS LAST) rn FROM d) WHERE rn = 1),
l AS (SELECT 'age' AS field, CAST(CASE WHEN trim(age) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE age END AS VARCHAR) AS value FROM cur
UNION ALL SELECT 'gender' AS field, CAST(CASE WHEN trim(gender) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE gender END AS VARCHAR) AS value FROM cur
UNION ALL SELECT 'income_band' AS field, CAST(CASE WHEN trim(income_band) IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE income_band END AS VARCHAR) AS value FROM cur),
c AS (SELECT field, value, count(*) AS n FROM l GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY field ORDER BY n DESC, value ASC NULLS LAST) AS rank FROM c)
SELECT field, CAST(rank AS INTEGER) AS rank, value, n FROM r WHERE rank <= 15
