WITH both_sides AS (
    SELECT s._id AS old_id, b.id_client AS new_id, s.nom AS old_nom, s.email AS old_email, s.pays AS old_pays, s.date_inscription AS old_date,
           s._written_at, b.nom, b.email, b.pays, b.date_inscription,
           s._id IS NOT NULL AND b.id_client IS NOT NULL AND (s.nom IS DISTINCT FROM b.nom OR s.email IS DISTINCT FROM b.email
           OR s.pays IS DISTINCT FROM b.pays OR s.date_inscription IS DISTINCT FROM b.date_inscription) AS changed
    FROM served_dim_client s FULL JOIN silver_clients b ON s._id = b.id_client
)
SELECT old_id AS _id, old_nom AS nom, old_email AS email, old_pays AS pays, old_date AS date_inscription, _written_at AS valid_from,
       CASE WHEN changed THEN TIMESTAMP '2027-01-02 02:00:00' END AS valid_to, NOT changed AS is_current
FROM both_sides WHERE old_id IS NOT NULL
UNION ALL
SELECT new_id, nom, email, pays, date_inscription, TIMESTAMP '2027-01-02 02:00:00', NULL, true
FROM both_sides WHERE changed OR old_id IS NULL
