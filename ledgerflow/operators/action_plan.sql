-- Ordered next-month advice codes per user and month.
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
         count(*) FILTER (WHERE NOT is_income AND coalesce(regexp_matches(lower(description), 'fee|charge|penalty|fine|interest'), false)) AS fee_count,
         coalesce(sum(amount) FILTER (WHERE NOT is_income AND coalesce(regexp_matches(lower(description), 'fee|charge|penalty|fine|interest'), false)), 0)::DECIMAL(28,2) AS fee_total,
         count(*) FILTER (WHERE NOT is_income AND (coalesce(lower(category) = 'subscriptions', false)
                                             OR coalesce(contains(lower(description), 'subscription'), false))) AS subs_count,
         coalesce(sum(amount) FILTER (WHERE NOT is_income AND (coalesce(lower(category) = 'subscriptions', false)
                                             OR coalesce(contains(lower(description), 'subscription'), false))), 0)::DECIMAL(28,2) AS subs_total
  FROM filled GROUP BY 1, 2),
stats AS (
  SELECT *, CASE WHEN inc > 0 THEN round_even(((inc - exp) * 100)::BIGINT * 1000.0 / ((inc * 100)::BIGINT), 0) / 1000.0 + 0.0
                 ELSE 0.0 END AS savings_rate
  FROM m),
flagged AS (
  SELECT *, CASE WHEN inc - exp < 0 THEN 'critical' WHEN savings_rate < 0.1 THEN 'warning' ELSE 'ok' END AS cashflow_flag
  FROM stats),
daily AS (
  SELECT user_id, period, CAST(ts AS DATE) AS date, sum(amount) AS spend
  FROM filled WHERE NOT is_income GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, period ORDER BY spend) AS rn,
         count(*) OVER (PARTITION BY user_id, period) AS n
  FROM daily),
med AS (
  SELECT user_id, period,
         sum(spend) FILTER (WHERE rn = (n + 1) // 2) + sum(spend) FILTER (WHERE rn = n // 2 + 1) AS median2
  FROM ranked GROUP BY 1, 2),
spikes AS (
  SELECT d.user_id, d.period, d.date, d.spend, m.median2
  FROM daily d JOIN med m USING (user_id, period)
  WHERE m.median2 > 0 AND d.spend * 4 > m.median2 * 3),
agg AS (
  SELECT user_id, period, list_sort(list(strftime(date, '%Y-%m-%d'))) AS days,
         round_even(((sum(spend) * 100)::BIGINT * 2 - count(*) * (max(median2) * 100)::BIGINT)::DOUBLE / 2, 0) / 100 AS extra
  FROM spikes GROUP BY 1, 2),
top AS (
  SELECT user_id, period, category FROM (
    SELECT user_id, period, category, row_number() OVER (PARTITION BY user_id, period ORDER BY sum(amount) DESC, category) AS rk
    FROM filled WHERE NOT is_income AND category IS NOT NULL GROUP BY 1, 2, 3) WHERE rk = 1),
month AS (
  SELECT f.*, coalesce(a.days, []) AS spike_days_list, coalesce(a.extra, 0)::DECIMAL(28,2) AS extra_spend, t.category AS top_category
  FROM flagged f LEFT JOIN agg a USING (user_id, period) LEFT JOIN top t USING (user_id, period)),
codes AS (
  SELECT user_id, period, list_filter([
    CASE WHEN savings_rate < 0.1 THEN 'start_saving' WHEN savings_rate < 0.25 THEN 'raise_saving' ELSE 'keep_saving' END,
    CASE WHEN fee_total > 0 THEN 'cut_fees' END,
    CASE WHEN len(spike_days_list) > 0 AND extra_spend > 0 THEN 'plan_spike' END,
    CASE WHEN subs_total > 0 THEN 'audit_subscriptions' END,
    CASE WHEN top_category IS NOT NULL AND top_category <> '' THEN 'cap_category' END], lambda x: x IS NOT NULL) AS fired
  FROM month)
SELECT user_id, period,
       (CASE WHEN len(fired) < 3 THEN list_append(fired, 'review_month') ELSE fired END)[1:5] AS actions,
       len((CASE WHEN len(fired) < 3 THEN list_append(fired, 'review_month') ELSE fired END)[1:5])::INTEGER AS n_actions
FROM codes
