SELECT _id, CAST(json_object('_id', _id, 'nom', nom, 'email', email, 'pays', pays,
  'date_inscription', CASE WHEN microsecond(date_inscription) % 1000000 = 0 THEN strftime(date_inscription, '%Y-%m-%dT%H:%M:%S') ELSE strftime(date_inscription, '%Y-%m-%dT%H:%M:%S.%f') END, '_written_at', CASE WHEN microsecond(_written_at) % 1000000 = 0 THEN strftime(_written_at, '%Y-%m-%dT%H:%M:%S') ELSE strftime(_written_at, '%Y-%m-%dT%H:%M:%S.%f') END) AS VARCHAR) AS json
FROM served_dim_client
