SELECT * FROM latest_vitals
