-- Places of users among all users of a month; equal values share a place.
WITH filled AS (
  SELECT t.*, strftime(ts, '%Y-%m') AS period,
         CASE WHEN category IS NULL OR regexp_full_match(category, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')
              THEN (SELECT arg_min(r.category, r.priority) FROM keyword_rules r WHERE contains(lower(concat_ws(' ', coalesce(t.description, 'none'), t.source, t.account_name)), r.keyword))
              ELSE category END AS shown
  FROM txns t),
sums AS (
  SELECT user_id, period, coalesce(sum(amount) FILTER (WHERE is_income), 0) AS income,
         coalesce(sum(amount) FILTER (WHERE NOT is_income), 0)::DECIMAL(28,2) AS total_expense,
         coalesce(sum(amount) FILTER (WHERE NOT is_income AND (coalesce(lower(shown) = 'subscriptions', false)
                                      OR coalesce(contains(lower(description), 'subscription'), false))), 0)::DECIMAL(28,2) AS subs_total
  FROM filled GROUP BY 1, 2),
rated AS (
  SELECT *, CASE WHEN income > 0 THEN round_even(((income - total_expense) * 100)::BIGINT * 1000.0 / (income * 100)::BIGINT, 0) / 1000.0 + 0.0
                 ELSE 0.0 END AS savings_rate
  FROM sums)
SELECT user_id, period, count(*) OVER (PARTITION BY period) AS users,
       savings_rate, rank() OVER (PARTITION BY period ORDER BY savings_rate DESC) AS savings_rank,
       total_expense, rank() OVER (PARTITION BY period ORDER BY total_expense DESC) AS expense_rank,
       subs_total, rank() OVER (PARTITION BY period ORDER BY subs_total DESC) AS subs_rank
FROM rated
