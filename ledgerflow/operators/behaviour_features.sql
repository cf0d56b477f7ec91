-- Four behaviour features per user and month.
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
m AS (
  SELECT user_id, period,
         coalesce(sum(amount) FILTER (WHERE is_income), 0) AS inc,
         coalesce(sum(amount) FILTER (WHERE NOT is_income), 0) AS exp,
         coalesce(sum(amount) FILTER (WHERE NOT is_income AND (coalesce(lower(category) = 'subscriptions', false)
                                             OR coalesce(contains(lower(description), 'subscription'), false))), 0) AS subs,
         coalesce(sum(amount) FILTER (WHERE NOT is_income AND coalesce(lower(category) = 'shopping', false)), 0) AS shop
  FROM filled GROUP BY 1, 2)
SELECT user_id, period,
       CASE WHEN inc > 0 THEN round_even(((inc - exp) * 100)::BIGINT * 1000.0 / ((inc * 100)::BIGINT), 0) / 1000.0 + 0.0
            ELSE 0.0 END AS savings_rate,
       exp::DOUBLE AS total_expense,
       subs::DOUBLE / CASE WHEN exp > 0 THEN exp::DOUBLE ELSE 0.000001 END AS subs_share,
       shop::DOUBLE / CASE WHEN exp > 0 THEN exp::DOUBLE ELSE 0.000001 END AS shopping_share
FROM m
