SELECT * EXCLUDE (is_network) FROM dashboard_measures WHERE NOT is_network
