SELECT *, (1 + list_count(list_value(UNPACK(COLUMNS(*)::VARCHAR))))::INTEGER AS n_keys
FROM source_events
