-- Spend per category in each expense month against the mean of the user's other expense months.
WITH g AS (
  SELECT t.*, (SELECT min(r.priority) FROM keyword_rules r
               WHERE contains(lower(concat_ws(' ', coalesce(t.description, 'none'), t.source, t.account_name)),
                              r.keyword)) AS rule_priority
  FROM txns t),
f AS (
  SELECT g.*, r.category AS guessed_category,
         (g.category IS NULL OR regexp_full_match(g.category, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS blank
  FROM g LEFT JOIN keyword_rules r ON r.priority = g.rule_priority),
filled AS (
  SELECT f.* EXCLUDE (category), f.category AS stored_category,
         CASE WHEN blank AND guessed_category IS NOT NULL THEN guessed_category ELSE category END AS category,
         (blank AND guessed_category IS NOT NULL) AS filled,
         strftime(ts, '%Y-%m') AS period
  FROM f),
months AS (SELECT DISTINCT user_id, period FROM filled WHERE NOT is_income),
mc AS (SELECT user_id, count(*) - 1 AS m FROM months GROUP BY 1 HAVING count(*) >= 2),
spend AS (SELECT user_id, period, category, sum(amount) AS s FROM filled
          WHERE NOT is_income AND category IS NOT NULL GROUP BY 1, 2, 3),
cats AS (SELECT user_id, category, sum(s) AS total FROM spend GROUP BY 1, 2)
SELECT mo.user_id, mo.period, c.category, coalesce(sp.s, 0)::DECIMAL(28,2) AS current,
       (c.total - coalesce(sp.s, 0))::DECIMAL(28,2) AS others, mc.m::INTEGER AS base_months,
       (c.total - coalesce(sp.s, 0))::DOUBLE / mc.m AS baseline
FROM months mo JOIN mc USING (user_id) JOIN cats c USING (user_id)
LEFT JOIN spend sp ON sp.user_id = mo.user_id AND sp.period = mo.period AND sp.category = c.category
