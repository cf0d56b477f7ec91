-- Per-row income/expense split, filled category and fee, subscription and shopping marks.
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
  FROM f)
SELECT id, user_id, period,
       CASE WHEN is_income THEN amount ELSE 0 END::DECIMAL(18,2) AS income_amount,
       CASE WHEN is_income THEN 0 ELSE amount END::DECIMAL(18,2) AS expense_amount,
       category,
       (NOT is_income AND coalesce(regexp_matches(lower(description), 'fee|charge|penalty|fine|interest'), false)) AS is_fee,
       (NOT is_income AND (coalesce(lower(category) = 'subscriptions', false)
                           OR coalesce(contains(lower(description), 'subscription'), false))) AS is_subscription,
       (NOT is_income AND coalesce(lower(category) = 'shopping', false)) AS is_shopping
FROM filled
