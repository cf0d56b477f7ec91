-- Which user and month each dashboard request shows.
WITH first_user AS (SELECT min(id) AS id FROM app_users),
latest AS (SELECT user_id, max(strftime(ts, '%Y-%m')) AS latest_period FROM txns GROUP BY 1),
months AS (SELECT DISTINCT user_id, strftime(ts, '%Y-%m') AS period FROM txns),
r AS (
  SELECT q.request_id, q.user_id AS requested_user_id, q.year, q.month,
         CASE WHEN q.user_id IN (SELECT id FROM app_users) THEN q.user_id ELSE (SELECT id FROM first_user) END AS user_id,
         NOT coalesce(q.user_id IN (SELECT id FROM app_users), false) AS fell_back
  FROM dashboard_requests q),
p AS (
  SELECT r.*, l.latest_period,
         CASE WHEN l.latest_period IS NULL THEN NULL
              WHEN r.year IS NOT NULL AND r.month IS NOT NULL THEN CAST(r.year AS VARCHAR) || '-' || lpad(CAST(r.month AS VARCHAR), 2, '0')
              ELSE l.latest_period END AS period
  FROM r LEFT JOIN latest l USING (user_id))
SELECT p.request_id, p.requested_user_id, p.user_id, p.fell_back, p.period,
       CASE WHEN p.latest_period IS NULL THEN 'no_data'
            WHEN EXISTS (SELECT 1 FROM months m WHERE m.user_id = p.user_id AND m.period = p.period) THEN 'ok'
            ELSE 'no_period_data' END AS status
FROM p
