SELECT payload_id, endpoint, ok, n_rows, latest_written_at, api_time FROM payload_meta
