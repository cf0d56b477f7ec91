-- Exact median of each user's daily expense totals per month.
SELECT user_id, period, count(*)::INTEGER AS expense_days, median(spend::DOUBLE) AS median_spend
FROM (SELECT user_id, strftime(ts, '%Y-%m') AS period, CAST(ts AS DATE) AS date, sum(amount) AS spend
      FROM txns WHERE NOT is_income GROUP BY 1, 2, 3)
GROUP BY 1, 2
