-- every profile version with its period of validity and the columns it changed; of differing rows of one moment the greatest
WITH kept AS (SELECT * EXCLUDE (place) FROM (
       SELECT *, row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY full_name DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST, city DESC NULLS LAST, region DESC NULLS LAST, postcode DESC NULLS LAST, country DESC NULLS LAST, income_band DESC NULLS LAST, tier_level DESC NULLS LAST, signup_date DESC NULLS LAST, total_spend DESC NULLS LAST, orders_12m DESC NULLS LAST, days_since_last_order DESC NULLS LAST, refund_count DESC NULLS LAST, session_count DESC NULLS LAST, clicks DESC NULLS LAST, page_views DESC NULLS LAST, email_open_rate DESC NULLS LAST, cart_abandon_rate DESC NULLS LAST, loyalty_points DESC NULLS LAST, complaint_count DESC NULLS LAST, satisfaction_score DESC NULLS LAST, price_sensitivity DESC NULLS LAST, acquisition_channel DESC NULLS LAST, campaign_code DESC NULLS LAST, campaign_cost DESC NULLS LAST, marketing_opt_in DESC NULLS LAST, legacy_segment_code DESC NULLS LAST, feedback_text DESC NULLS LAST, responded DESC NULLS LAST) AS place
       FROM shopper_profiles) WHERE place = 1),
compared AS (SELECT *, to_json(kept) AS now, lag(to_json(kept)) OVER w AS previous, lead(updated_at) OVER w AS valid_to, row_number() OVER w AS version_no
             FROM kept WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at))
SELECT * EXCLUDE (now, previous, valid_to, version_no), valid_to, valid_to IS NULL AS is_current, version_no,
       CASE WHEN version_no > 1 THEN list_sort(list_filter(json_keys(now), lambda k: k <> 'updated_at' AND (now -> k)::VARCHAR IS DISTINCT FROM (previous -> k)::VARCHAR)) END AS changed_columns
FROM compared
