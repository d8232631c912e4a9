SELECT * EXCLUDE (minutes),
       CASE WHEN revenue_trend_pct > 10 THEN 'PRICE_UP' WHEN revenue_trend_pct < -10 THEN 'PROMO' ELSE 'NEUTRAL' END
           AS decision,
       (CASE decision WHEN 'PRICE_UP' THEN 1.2 WHEN 'PROMO' THEN 0.8 ELSE 1 END)::DOUBLE AS price_factor,
       CASE decision WHEN 'PRICE_UP' THEN 'Revenue is rising, so prices go up by 20%.'
                     WHEN 'PROMO' THEN 'Revenue is falling, so a promotion takes 20% off.'
                     ELSE 'Revenue is steady, so prices stay at their list level.' END AS reasoning
FROM {{agent_signals}}
WHERE minutes = 5
