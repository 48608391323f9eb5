SELECT payload_id, CAST(pos AS INTEGER) AS pos, json_extract_string(elem, '$.year_month') AS year_month, TRY_CAST(json_extract_string(elem, '$.revenue') AS DOUBLE) AS revenue, TRY_CAST(json_extract_string(elem, '$.revenue_prev') AS DOUBLE) AS revenue_prev, TRY_CAST(json_extract_string(elem, '$.pct_change') AS DOUBLE) AS pct_change
FROM (
  SELECT payload_id, unnest(arr) AS elem, unnest(range(len(arr))) AS pos
  FROM (
    SELECT payload_id, json_extract(CASE WHEN json_type(body_json) = 'ARRAY' THEN body_json ELSE json_extract(body_json, '$.data') END, '$[*]') AS arr
    FROM payload_meta
    WHERE ok AND endpoint = '/agg_monthly'
  )
)
