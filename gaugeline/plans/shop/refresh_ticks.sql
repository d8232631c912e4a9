-- Every multiple of five minutes over the shop's events, both ends rounded up.
SELECT make_timestamptz(n * 300000000) AS tick
FROM (SELECT unnest(generate_series((epoch_us(min(created_at)) + 299999999) // 300000000,
                                    (epoch_us(max(created_at)) + 299999999) // 300000000)) AS n
      FROM shop_events)
