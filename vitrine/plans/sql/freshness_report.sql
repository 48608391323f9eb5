SELECT e.endpoint, r.latest_written_at, r.api_time,
  (epoch_us(r.api_time) - epoch_us(r.latest_written_at)) / 1000000.0 AS server_lag_s,
  (epoch_us(TIMESTAMP '2027-01-06 00:00:00') - epoch_us(r.latest_written_at)) / 1000000.0 AS client_lag_s
FROM (SELECT DISTINCT endpoint FROM api_payloads) e
LEFT JOIN (
  SELECT *, row_number() OVER (PARTITION BY endpoint ORDER BY requested_at DESC, payload_id DESC) AS rn FROM payload_meta WHERE ok
) r ON r.endpoint = e.endpoint AND r.rn = 1
