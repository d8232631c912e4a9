SELECT * EXCLUDE (episode_no, n),
       avg(COLUMNS(* EXCLUDE (msg_id, device_id, episode_no, n))) OVER short_span AS "\0_ma_short",
       avg(COLUMNS(* EXCLUDE (msg_id, device_id, episode_no, n))) OVER mid_span AS "\0_ma_mid",
       avg(COLUMNS(* EXCLUDE (msg_id, device_id, episode_no, n))) OVER long_span AS "\0_ma_long",
       avg(COLUMNS(* EXCLUDE (msg_id, device_id, episode_no, n))) OVER short_span
           - avg(COLUMNS(* EXCLUDE (msg_id, device_id, episode_no, n))) OVER long_span AS "\0_trend_sl",
       avg(COLUMNS(* EXCLUDE (msg_id, device_id, episode_no, n))) OVER mid_span
           - avg(COLUMNS(* EXCLUDE (msg_id, device_id, episode_no, n))) OVER long_span AS "\0_trend_ml",
       stddev_pop(COLUMNS(* EXCLUDE (msg_id, device_id, episode_no, n))) OVER mid_span AS "\0_std_mid",
       count(*) OVER short_span / 5 AS buffer_fill_short,
       count(*) OVER mid_span / 20 AS buffer_fill_mid,
       count(*) OVER long_span / 60 AS buffer_fill_long
FROM {{episode_signals}}
WINDOW short_span AS (PARTITION BY device_id, episode_no ORDER BY n ROWS 4 PRECEDING),
       mid_span AS (PARTITION BY device_id, episode_no ORDER BY n ROWS 19 PRECEDING),
       long_span AS (PARTITION BY device_id, episode_no ORDER BY n ROWS 59 PRECEDING)
