SELECT * EXCLUDE (is_network, age_group, insurance_type) FROM dashboard_measures WHERE is_network
