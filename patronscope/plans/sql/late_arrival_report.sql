-- per UTC event day: rows, redeliveries, late (> 1 h), early and largest lag in whole seconds
SELECT CAST(timezone('UTC', event_time) AS DATE) AS event_date,
  count(*) AS n_rows,
  count(*) - count(DISTINCT touch_id) AS n_redelivered,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_time) > 3600000000) AS n_late,
  count(*) FILTER (WHERE received_at < event_time) AS n_early,
  max(CAST(floor((epoch_us(received_at) - epoch_us(event_time)) / 1000000) AS BIGINT)) AS max_lag_seconds
FROM touchpoints GROUP BY 1
