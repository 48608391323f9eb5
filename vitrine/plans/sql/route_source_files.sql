SELECT source_file,
  CASE WHEN lower(source_file) LIKE '%client%' THEN 'clients' WHEN lower(source_file) LIKE '%achat%' THEN 'achats' ELSE 'generic' END AS cleaner
FROM (SELECT source_file FROM raw_clients UNION SELECT source_file FROM raw_purchases)
