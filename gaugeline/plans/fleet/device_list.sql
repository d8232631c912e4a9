SELECT device_id, row_number() OVER (ORDER BY device_id) AS place FROM hvac_device_status
