-- Monthly totals, savings rate (half-even, 3 places) and cash-flow flag.
WITH m AS (
  SELECT user_id, strftime(ts, '%Y-%m') AS period,
         coalesce(sum(amount) FILTER (WHERE is_income), 0)::DECIMAL(28,2) AS total_income,
         coalesce(sum(amount) FILTER (WHERE NOT is_income), 0)::DECIMAL(28,2) AS total_expense
  FROM txns GROUP BY 1, 2),
r AS (
  SELECT *, (total_income - total_expense)::DECIMAL(28,2) AS net,
         CASE WHEN total_income > 0
              THEN round_even(((total_income - total_expense) * 100)::BIGINT * 1000.0
                              / ((total_income * 100)::BIGINT), 0) / 1000.0 + 0.0
              ELSE 0.0 END AS savings_rate
  FROM m)
SELECT user_id, period, total_income, total_expense, net, savings_rate,
       CASE WHEN net < 0 THEN 'critical' WHEN savings_rate < 0.1 THEN 'warning' ELSE 'ok' END AS cashflow_flag
FROM r
