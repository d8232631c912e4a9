WITH RECURSIVE bases AS MATERIALIZED (
    SELECT tick, row_number() OVER (ORDER BY tick) AS n,
           coalesce(sum(amount / CASE WHEN price_factor > 0 THEN price_factor ELSE 1 END), 0) AS base
    FROM {{refresh_ticks}}
    LEFT JOIN (FROM {{shop_fields}} WHERE topic = 'purchase_events')
           ON created_at > tick - INTERVAL 5 MINUTE AND created_at <= tick
    GROUP BY tick),
replay AS (
    SELECT n, tick, base, 1::DOUBLE AS applied, 0::DOUBLE AS trend, 1::DOUBLE AS chosen FROM bases WHERE n = 1
    UNION ALL
    SELECT *, CASE WHEN round(trend, 1) > 10 THEN 1.2 WHEN round(trend, 1) < -10 THEN 0.8 ELSE 1 END
    FROM (SELECT b.n, b.tick, b.base, r.chosen,
                 CASE WHEN r.base > 0 THEN 100 * (b.base * r.chosen - r.base * r.applied) / (r.base * r.applied)
                      ELSE 0 END AS trend
          FROM replay r JOIN bases b ON b.n = r.n + 1))
SELECT tick, base AS base_revenue, applied AS applied_factor, base * applied AS revenue, trend AS trend_pct,
       CASE WHEN chosen > 1 THEN 'PRICE_UP' WHEN chosen < 1 THEN 'PROMO' ELSE 'NEUTRAL' END AS decision,
       chosen AS next_factor
FROM replay
