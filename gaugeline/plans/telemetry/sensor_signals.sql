SELECT * EXCLUDE (episode_no, n) FROM {{episode_signals}}
