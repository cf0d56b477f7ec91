-- One wide row of monthly aggregates per user and month.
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
marks AS (
  SELECT *, (NOT is_income AND coalesce(regexp_matches(lower(description), 'fee|charge|penalty|fine|interest'), false)) AS is_fee,
         (NOT is_income AND (coalesce(lower(category) = 'subscriptions', false)
                             OR coalesce(contains(lower(description), 'subscription'), false))) AS is_subs,
         (NOT is_income AND coalesce(lower(category) = 'shopping', false)) AS is_shop
  FROM filled)
SELECT user_id, period,
       coalesce(sum(amount) FILTER (WHERE is_income), 0)::DECIMAL(28,2) AS total_income,
       coalesce(sum(amount) FILTER (WHERE NOT is_income), 0)::DECIMAL(28,2) AS total_expense,
       (coalesce(sum(amount) FILTER (WHERE is_income), 0) - coalesce(sum(amount) FILTER (WHERE NOT is_income), 0))::DECIMAL(28,2) AS net,
       count(*) FILTER (WHERE NOT is_income) AS expense_rows,
       count(*) FILTER (WHERE is_fee) AS fee_count,
       coalesce(sum(amount) FILTER (WHERE is_fee), 0)::DECIMAL(28,2) AS fee_total,
       count(*) FILTER (WHERE is_subs) AS subs_count,
       coalesce(sum(amount) FILTER (WHERE is_subs), 0)::DECIMAL(28,2) AS subs_total,
       coalesce(sum(amount) FILTER (WHERE is_shop), 0)::DECIMAL(28,2) AS shopping_total,
       coalesce(sum(amount) FILTER (WHERE NOT is_income AND category IS NULL), 0)::DECIMAL(28,2) AS uncategorised_expense
FROM marks GROUP BY 1, 2
