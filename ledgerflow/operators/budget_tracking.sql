-- Each stored budget against the month's spend in its category, every month of its user.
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
bud AS (SELECT id AS budget_id, user_id, category, amount::DECIMAL(18,2) AS budget FROM budgets),
periods AS (SELECT DISTINCT user_id, period FROM filled),
spend AS (SELECT user_id, period, category, sum(amount) AS s FROM filled
          WHERE NOT is_income AND category IS NOT NULL GROUP BY 1, 2, 3),
rows AS (
  SELECT b.budget_id, b.user_id, p.period, b.category, b.budget, coalesce(s.s, 0)::DECIMAL(28,2) AS actual
  FROM bud b JOIN periods p USING (user_id)
  LEFT JOIN spend s ON s.user_id = b.user_id AND s.period = p.period AND s.category = b.category)
SELECT budget_id, user_id, period, category, budget, actual,
       CASE WHEN budget > 0 THEN round_even((actual * 100)::BIGINT * 100.0 / (budget * 100)::BIGINT, 0) / 100.0 + 0.0
            ELSE 0.0 END AS utilisation,
       CASE WHEN budget <= 0 THEN 'under' WHEN actual * 10 < budget * 8 THEN 'under'
            WHEN actual * 10 <= budget * 11 THEN 'near' ELSE 'over' END AS status
FROM rows
