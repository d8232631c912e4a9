-- The signals of both agents: `minutes` is 5 for the price agent's ticks and 15 for the hourly ones.
WITH ticks AS (
    SELECT tick, 5 AS minutes FROM {{refresh_ticks}}
    UNION
    SELECT make_timestamptz((epoch_us(tick) + 3599999999) // 3600000000 * 3600000000), 15 FROM {{refresh_ticks}}),
spans AS (
    SELECT *, created_at > tick - to_minutes(minutes) AS is_current
    FROM ticks
    LEFT JOIN {{shop_fields}} ON created_at > tick - to_minutes(2 * minutes) AND created_at <= tick),
sums AS (
    SELECT tick, minutes,
           count(*) FILTER (is_current AND topic = 'click_events') AS clicks,
           count(*) FILTER (is_current AND topic = 'purchase_events') AS purchases,
           count(DISTINCT user_id) FILTER (is_current AND topic = 'click_events') AS active_users,
           coalesce(sum(amount) FILTER (is_current AND topic = 'purchase_events'), 0) AS earned,
           coalesce(sum(amount) FILTER (NOT is_current AND topic = 'purchase_events'), 0) AS earned_before
    FROM spans
    GROUP BY tick, minutes),
whole AS (
    SELECT *, 1000 * purchases AS bought, nullif(clicks, 0) AS seen,
           ((earned - earned_before) * 1000000000)::HUGEINT * 1000 AS gain,
           CASE WHEN earned_before > 0 THEN (earned_before * 1000000000)::HUGEINT END AS base
    FROM sums)
SELECT tick, minutes, clicks, purchases, active_users, earned::DOUBLE AS revenue, earned_before::DOUBLE AS revenue_prev,
       coalesce(bought // seen + (2 * (bought % seen) + bought // seen % 2 > seen)::INT, 0) / 10 AS conversion_rate,
       coalesce(sign(gain) * (abs(gain) // base + (2 * (abs(gain) % base) + abs(gain) // base % 2 > base)::INT), 0) / 10
           AS revenue_trend_pct
FROM whole
