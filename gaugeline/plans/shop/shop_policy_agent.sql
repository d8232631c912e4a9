SELECT * EXCLUDE (minutes),
       CASE WHEN conversion_rate > 40 OR revenue_trend_pct > 20 THEN 'PRICE_UP'
            WHEN conversion_rate < 10 OR revenue_trend_pct < -20 THEN 'PROMO'
            ELSE 'NEUTRAL' END AS decision
FROM {{agent_signals}}
WHERE minutes = 15
