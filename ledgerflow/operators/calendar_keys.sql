-- Calendar keys of every ledger row.
SELECT id, user_id, CAST(ts AS DATE) AS date, strftime(ts, '%Y-%m') AS period,
       strftime(ts, '%G-W%V') AS week,
       CAST(date_trunc('month', ts) AS TIMESTAMP) AS month_start,
       CAST(date_trunc('month', ts) + INTERVAL 1 MONTH AS TIMESTAMP) AS next_month_start
FROM txns
