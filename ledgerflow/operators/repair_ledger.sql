-- Months whose figures change when double accounts are merged and repeated imports are dropped.
WITH folded AS (
  SELECT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM app_users
), owners AS (
  SELECT id, CASE WHEN email IS NULL OR email = '' THEN id ELSE min(id) OVER (PARTITION BY email) END AS kept FROM folded
), moved AS (
  SELECT t.* EXCLUDE (user_id), coalesce(o.kept, t.user_id) AS user_id,
         coalesce(o.kept <> t.user_id, false) AS moved, strftime(t.ts, '%Y-%m') AS period
  FROM txns t LEFT JOIN owners o ON o.id = t.user_id
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, ts, amount, is_income, category, description, source, account_name
                               ORDER BY id) AS copy
  FROM moved
)
SELECT user_id, period, count(*) FILTER (moved) AS moved_rows, count(*) FILTER (copy > 1) AS removed_rows,
       coalesce(sum(amount) FILTER (copy = 1 AND is_income), 0)::DECIMAL(28, 2) AS total_income,
       coalesce(sum(amount) FILTER (copy = 1 AND NOT is_income), 0)::DECIMAL(28, 2) AS total_expense,
       coalesce(sum(CASE WHEN is_income THEN amount ELSE -amount END) FILTER (copy = 1), 0)::DECIMAL(28, 2) AS net
FROM numbered
GROUP BY user_id, period
HAVING count(*) FILTER (moved) > 0 OR count(*) FILTER (copy > 1) > 0
