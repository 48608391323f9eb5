WITH spellings AS (SELECT produit, count(*) AS transactions, sum(montant) AS revenue FROM silver_purchases WHERE produit IS NOT NULL GROUP BY produit)
SELECT produit, first_value(produit) OVER (PARTITION BY lower(trim(produit, chr(9) || chr(10) || chr(13) || chr(32) || chr(160))) ORDER BY transactions DESC, produit) AS product, transactions, revenue
FROM spellings
