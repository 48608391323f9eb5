-- Clean clients: one row per parsed id, latest sign-up (undated counts as latest).
SELECT id_client, nom, email, date_inscription, pays
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id_client
    ORDER BY date_inscription DESC NULLS FIRST, nom DESC NULLS LAST, email DESC NULLS LAST, pays DESC NULLS LAST,
             source_file DESC, line_no DESC
  ) AS rn
  FROM clients_parsed
  WHERE id_client IS NOT NULL
)
WHERE rn = 1
