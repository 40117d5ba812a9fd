-- hourly event-time counts per touch type over distinct touches, rows more than 14 days late left out
WITH u AS (SELECT DISTINCT ON (touch_id) * FROM touchpoints
           WHERE epoch_us(received_at) - epoch_us(event_time) <= CAST(1209600000000 AS BIGINT))
SELECT make_timestamptz(epoch_us(event_time) - epoch_us(event_time) % 3600000000) AS window_start,
  lower(trim(touch_type)) AS touch_type,
  count(*) AS n_touches,
  count(DISTINCT customer_id) AS n_customers,
  sum(amount) AS amount
FROM u GROUP BY 1, 2
