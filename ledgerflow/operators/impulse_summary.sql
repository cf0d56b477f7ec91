-- Spike dates and extra spend above the median per user and month.
WITH daily AS (
  SELECT user_id, strftime(ts, '%Y-%m') AS period, CAST(ts AS DATE) AS date, sum(amount)::DECIMAL(28,2) AS spend
  FROM txns WHERE NOT is_income GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, period ORDER BY spend) AS rn,
         count(*) OVER (PARTITION BY user_id, period) AS n
  FROM daily),
med AS (
  SELECT user_id, period, max(n) AS n,
         sum(spend) FILTER (WHERE rn = (n + 1) // 2) + sum(spend) FILTER (WHERE rn = n // 2 + 1) AS median2
  FROM ranked GROUP BY 1, 2),
spikes AS (
  SELECT d.user_id, d.period, d.date, d.spend, m.median2
  FROM daily d JOIN med m USING (user_id, period)
  WHERE m.median2 > 0 AND d.spend * 4 > m.median2 * 3),
months AS (SELECT DISTINCT user_id, strftime(ts, '%Y-%m') AS period FROM txns),
agg AS (
  SELECT user_id, period, list_sort(list(strftime(date, '%Y-%m-%d'))) AS days, count(*) AS k,
         round_even(((sum(spend) * 100)::BIGINT * 2 - count(*) * (max(median2) * 100)::BIGINT)::DOUBLE / 2, 0) / 100 AS extra
  FROM spikes GROUP BY 1, 2)
SELECT m.user_id, m.period, coalesce(a.days, []) AS days, coalesce(a.k, 0)::INTEGER AS spike_days,
       coalesce(a.extra, 0)::DECIMAL(28,2) AS extra_spend
FROM months m LEFT JOIN agg a USING (user_id, period)
