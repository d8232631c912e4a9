-- Each device's reading with the greatest time, then id.
FROM hvac_metrics QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, id DESC) = 1
