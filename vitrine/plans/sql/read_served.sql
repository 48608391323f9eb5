SELECT nom, email, pays, date_inscription FROM served_dim_client
