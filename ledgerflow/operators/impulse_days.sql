-- Days above 1.5 times the month's median daily spend.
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
  WHERE m.median2 > 0 AND d.spend * 4 > m.median2 * 3)
SELECT user_id, period, date, spend, median2::DOUBLE / 2 AS median_spend,
       spend::DOUBLE - median2::DOUBLE / 2 AS excess
FROM spikes
