SELECT *, avg(revenue) OVER (ORDER BY minute_start ROWS 4 PRECEDING) AS revenue_trend
FROM {{revenue_per_minute}}
