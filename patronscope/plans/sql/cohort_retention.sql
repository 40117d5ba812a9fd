-- per month of the first purchase and months since then: buyers, their share of the cohort, and revenue
WITH bought AS (
  SELECT DISTINCT touch_id, customer_id, CAST(date_trunc('month', timezone('UTC', event_time)) AS DATE) AS month, amount
  FROM touchpoints
  WHERE lower(trim(touch_type)) = 'purchase' AND customer_id IS NOT NULL AND event_time IS NOT NULL
), firsts AS (
  SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY 1
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1
), grid AS (
  SELECT cohort_month, cohort_size, unnest(range(date_diff('month', cohort_month, (SELECT max(month) FROM bought)) + 1)) AS month_no FROM sizes
), active AS (
  SELECT cohort_month, date_diff('month', cohort_month, month) AS month_no, count(DISTINCT customer_id) AS n_active, sum(amount) AS revenue
  FROM bought JOIN firsts USING (customer_id) GROUP BY 1, 2
)
SELECT cohort_month, CAST(month_no AS INTEGER) AS month_no, cohort_size, coalesce(n_active, 0) AS n_active,
  coalesce(n_active, 0) / cohort_size AS retention, coalesce(revenue, 0) AS revenue
FROM grid LEFT JOIN active USING (cohort_month, month_no)
