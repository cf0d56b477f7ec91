-- Income, expense and net per user and calendar month.
SELECT user_id, strftime(ts, '%Y-%m') AS period,
       coalesce(sum(amount) FILTER (WHERE is_income), 0)::DECIMAL(28,2) AS total_income,
       coalesce(sum(amount) FILTER (WHERE NOT is_income), 0)::DECIMAL(28,2) AS total_expense,
       (coalesce(sum(amount) FILTER (WHERE is_income), 0)
        - coalesce(sum(amount) FILTER (WHERE NOT is_income), 0))::DECIMAL(28,2) AS net
FROM txns GROUP BY 1, 2
