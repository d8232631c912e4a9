SELECT id,
       CASE WHEN gap + power + vibration IS NOT NULL
            THEN (gap < 8.6 AND rpm < 1380)::INT + (power NOT BETWEEN 3500 AND 9000)::INT
                 + (torque > 60 OR gap > 13.5)::INT + (vibration > 0.8)::INT END AS fault_count,
       CASE WHEN fault_count > 0 THEN 0.42 + 0.15 * (fault_count - 1)
            WHEN fault_count = 0 THEN least(0.39, 0.02 + 0.38 * greatest(
                least(1, greatest(0, 1 - (gap - 8.6) / 6)) * least(1, greatest(0, 1 - (rpm - 1380) / 500)),
                least(1, greatest(0, (6500 - power) / 3000, (power - 6500) / 2500)),
                least(1, greatest(0, (torque - 40) / 25, (vibration - 0.3) / 0.5)))) END AS risk_score
FROM (SELECT *, proc_temp - air_temp AS gap, torque * rpm * 2 * pi() / 60 AS power FROM hvac_metrics)
