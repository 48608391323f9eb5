WITH batch AS (
  SELECT id_client AS _id, trim(nom, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS nom, trim(email, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS email, trim(pays, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS pays, date_inscription FROM silver_clients
),
actions AS (
  SELECT CASE WHEN t._id IS NULL THEN 'insert' WHEN b._id IS NULL THEN 'untouched'
    WHEN t.nom IS NOT DISTINCT FROM b.nom AND t.email IS NOT DISTINCT FROM b.email AND t.pays IS NOT DISTINCT FROM b.pays
         AND t.date_inscription IS NOT DISTINCT FROM b.date_inscription THEN 'unchanged' ELSE 'update' END AS action
  FROM served_dim_client t FULL OUTER JOIN batch b ON t._id = b._id
)
SELECT a.action, count(x.action) AS rows
FROM (VALUES ('insert'), ('update'), ('unchanged'), ('untouched')) a(action) LEFT JOIN actions x ON x.action = a.action
GROUP BY a.action
