-- Per captured response: usable or not, rows, newest-write and server times.
SELECT payload_id, endpoint, requested_at, ok, body_json, CAST(CASE WHEN ok THEN json_array_length(elems) ELSE 0 END AS INTEGER) AS n_rows,
  CASE WHEN ok AND is_obj THEN CASE WHEN regexp_full_match(trim(latest_text, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(trim(latest_text, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS TIMESTAMP) END END AS latest_written_at,
  CASE WHEN ok AND is_obj THEN CASE WHEN regexp_full_match(trim(api_text, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?') THEN TRY_CAST(trim(api_text, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS TIMESTAMP) END END AS api_time
FROM (
  SELECT *, elems IS NOT NULL AS ok,
    json_extract_string(body_json, '$.latest_written_at') AS latest_text, json_extract_string(body_json, '$.api_time') AS api_text
  FROM (
    SELECT *,
      CASE WHEN json_type(body_json) = 'ARRAY' THEN body_json
           WHEN json_type(body_json) = 'OBJECT' AND json_type(body_json, '$.data') = 'ARRAY' THEN json_extract(body_json, '$.data') END AS elems,
      coalesce(json_type(body_json) = 'OBJECT', false) AS is_obj
    FROM (
      SELECT payload_id, endpoint, requested_at,
        CASE WHEN coalesce(json_valid(trim(body, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))), false) THEN trim(body, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) END AS body_json
      FROM api_payloads
    )
  )
)
