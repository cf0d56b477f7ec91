-- Expense per user and calendar date.
SELECT user_id, strftime(ts, '%Y-%m') AS period, CAST(ts AS DATE) AS date, sum(amount)::DECIMAL(28,2) AS spend
FROM txns WHERE NOT is_income GROUP BY 1, 2, 3
