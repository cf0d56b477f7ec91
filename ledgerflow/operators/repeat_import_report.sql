-- Groups of ledger rows equal in everything but the id.
SELECT min(id) AS first_id, user_id, ts, amount, is_income, category, description, source, account_name,
       count(*) AS copies, list_sort(list(id)) AS ids
FROM txns GROUP BY user_id, ts, amount, is_income, category, description, source, account_name
HAVING count(*) > 1
