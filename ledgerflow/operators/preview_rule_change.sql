-- Money that moves between categories when 'coffee' and 'bill' are tried before the stored rules.
WITH blank AS (
  SELECT t.*, lower(concat_ws(' ', coalesce(t.description, 'none'), t.source, t.account_name)) AS words
  FROM txns t WHERE category IS NULL OR regexp_full_match(category, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')),
judged AS (
  SELECT b.*, coalesce((SELECT arg_min(r.category, r.priority) FROM keyword_rules r WHERE contains(b.words, r.keyword)), category) AS old_category
  FROM blank b),
moved AS (
  SELECT *, CASE WHEN contains(words, 'coffee') THEN 'Food' WHEN contains(words, 'bill') THEN 'Bills / Utilities'
                 ELSE old_category END AS new_category
  FROM judged)
SELECT old_category, new_category, count(*) AS rows, count(DISTINCT user_id) AS users,
       coalesce(sum(amount) FILTER (WHERE is_income), 0)::DECIMAL(28,2) AS income,
       coalesce(sum(amount) FILTER (WHERE NOT is_income), 0)::DECIMAL(28,2) AS expense
FROM moved WHERE old_category IS DISTINCT FROM new_category GROUP BY 1, 2
