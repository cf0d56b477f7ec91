-- Rows and money each rule decides when filling, and rows it loses to an earlier rule.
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
hits AS (
  SELECT r.priority, count(*) AS shadowed_rows
  FROM filled x JOIN keyword_rules r
    ON contains(lower(concat_ws(' ', coalesce(x.description, 'none'), x.source, x.account_name)), r.keyword)
   AND x.rule_priority < r.priority
  GROUP BY 1),
decided AS (
  SELECT rule_priority AS priority, count(*) AS rows_decided, sum(amount) AS amount_decided
  FROM filled WHERE blank AND rule_priority IS NOT NULL GROUP BY 1)
SELECT r.priority, r.keyword, r.category, coalesce(d.rows_decided, 0)::BIGINT AS rows_decided,
       coalesce(d.amount_decided, 0)::DECIMAL(28,2) AS amount_decided,
       coalesce(h.shadowed_rows, 0)::BIGINT AS shadowed_rows
FROM keyword_rules r LEFT JOIN decided d USING (priority) LEFT JOIN hits h USING (priority)
