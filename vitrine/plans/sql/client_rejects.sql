SELECT source_file, line_no, CASE WHEN id_client IS NULL THEN 'missing_id' ELSE 'superseded' END AS reason
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id_client
    ORDER BY date_inscription DESC NULLS FIRST, nom DESC NULLS LAST, email DESC NULLS LAST, pays DESC NULLS LAST, source_file DESC, line_no DESC
  ) AS rn
  FROM clients_parsed
)
WHERE id_client IS NULL OR rn > 1
