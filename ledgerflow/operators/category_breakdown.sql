-- Monthly expense per filled category, ranked largest first (ties by category).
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
s AS (SELECT user_id, period, category, sum(amount)::DECIMAL(28,2) AS total_spend
      FROM filled WHERE NOT is_income AND category IS NOT NULL GROUP BY 1, 2, 3)
SELECT user_id, period, category, total_spend,
       CAST(row_number() OVER (PARTITION BY user_id, period ORDER BY total_spend DESC, category COLLATE "binary" ASC) AS INTEGER) AS rank
FROM s
