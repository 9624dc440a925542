SELECT * FROM alert_episodes
