SELECT id_client, nom, email, pays, date_inscription FROM silver_clients
