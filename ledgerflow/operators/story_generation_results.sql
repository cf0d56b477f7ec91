-- The newest usable answer of the text model for every user and month with transactions.
WITH told AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body, '$.choices[0].message.content') = 'VARCHAR'
                 THEN json_extract_string(body, '$.choices[0].message.content') END AS said
  FROM model_replies),
best AS (
  SELECT user_id, period, max(struct_pack(received_at, reply_id, said)) FILTER (WHERE NOT regexp_full_match(said, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS b
  FROM told GROUP BY 1, 2),
months AS (SELECT DISTINCT user_id, strftime(ts, '%Y-%m') AS period FROM txns)
SELECT m.user_id, m.period,
       CASE WHEN b IS NOT NULL THEN 'generated' WHEN best.user_id IS NOT NULL THEN 'failed' ELSE 'unanswered' END AS status,
       b.reply_id AS reply_id, b.received_at AS created_at,
       regexp_replace(b.said, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text
FROM months m LEFT JOIN best USING (user_id, period)
