-- Violations of the stored tables' declared constraints.
WITH u_id AS (SELECT id, count(*) AS n FROM app_users WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
u_email AS (SELECT email, count(*) AS n FROM app_users WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
u_fold AS (SELECT lower(regexp_replace(email, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS e, count(*) AS n
           FROM app_users WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
t_id AS (SELECT id, count(*) AS n FROM txns WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
b_id AS (SELECT id, count(*) AS n FROM budgets WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
b_cat AS (SELECT user_id, category, count(*) AS n FROM budgets WHERE user_id IS NOT NULL AND category IS NOT NULL
          GROUP BY 1, 2 HAVING count(*) > 1)
SELECT * FROM (VALUES
  ('app_users', 'duplicate_id', (SELECT coalesce(sum(n), 0) FROM u_id)::BIGINT),
  ('app_users', 'null_name', (SELECT count(*) FROM app_users WHERE name IS NULL)::BIGINT),
  ('app_users', 'duplicate_email', (SELECT coalesce(sum(n), 0) FROM u_email)::BIGINT),
  ('app_users', 'duplicate_email_folded', (SELECT coalesce(sum(n), 0) FROM u_fold)::BIGINT),
  ('txns', 'duplicate_id', (SELECT coalesce(sum(n), 0) FROM t_id)::BIGINT),
  ('txns', 'null_required', (SELECT count(*) FROM txns WHERE user_id IS NULL OR ts IS NULL OR amount IS NULL OR is_income IS NULL)::BIGINT),
  ('txns', 'orphan_user', (SELECT count(*) FROM txns WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL))::BIGINT),
  ('budgets', 'duplicate_id', (SELECT coalesce(sum(n), 0) FROM b_id)::BIGINT),
  ('budgets', 'null_required', (SELECT count(*) FROM budgets WHERE user_id IS NULL OR category IS NULL OR amount IS NULL)::BIGINT),
  ('budgets', 'orphan_user', (SELECT count(*) FROM budgets WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL))::BIGINT),
  ('budgets', 'duplicate_category', (SELECT coalesce(sum(n), 0) FROM b_cat)::BIGINT)
) AS v(table_name, rule, violations)
