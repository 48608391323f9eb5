WITH batch AS (
  SELECT id_client AS _id, trim(nom, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS nom, trim(email, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS email, trim(pays, (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS pays, date_inscription FROM silver_clients
)
SELECT t._id, 'nom' AS field, CAST(t.nom AS VARCHAR) AS served, CAST(b.nom AS VARCHAR) AS incoming
FROM served_dim_client t JOIN batch b ON t._id = b._id WHERE t.nom IS DISTINCT FROM b.nom UNION ALL
SELECT t._id, 'email' AS field, CAST(t.email AS VARCHAR) AS served, CAST(b.email AS VARCHAR) AS incoming
FROM served_dim_client t JOIN batch b ON t._id = b._id WHERE t.email IS DISTINCT FROM b.email UNION ALL
SELECT t._id, 'pays' AS field, CAST(t.pays AS VARCHAR) AS served, CAST(b.pays AS VARCHAR) AS incoming
FROM served_dim_client t JOIN batch b ON t._id = b._id WHERE t.pays IS DISTINCT FROM b.pays UNION ALL
SELECT t._id, 'date_inscription' AS field, CAST(t.date_inscription AS VARCHAR) AS served, CAST(b.date_inscription AS VARCHAR) AS incoming
FROM served_dim_client t JOIN batch b ON t._id = b._id WHERE t.date_inscription IS DISTINCT FROM b.date_inscription
