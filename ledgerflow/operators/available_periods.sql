-- Months and years with data per user, the latest month and the month count.
WITH p AS (SELECT DISTINCT user_id, strftime(ts, '%Y-%m') AS period FROM txns)
SELECT user_id, list_sort(list(period)) AS periods,
       list_sort(list(DISTINCT CAST(substr(period, 1, 4) AS INTEGER))) AS years,
       max(period) AS latest_period, count(*)::INTEGER AS months
FROM p GROUP BY user_id
