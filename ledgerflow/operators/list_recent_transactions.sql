-- The newest 100 ledger rows by time then id.
SELECT CAST(row_number() OVER (ORDER BY ts DESC, id DESC) AS INTEGER) AS rank, id, user_id, ts, amount, is_income,
       category, description, source, account_name
FROM txns ORDER BY ts DESC, id DESC LIMIT 100
