-- Ledger rows of December 2024.
SELECT id, user_id, ts, amount, is_income, category, description, source, account_name
FROM txns WHERE ts >= TIMESTAMP '2024-12-01 00:00:00' AND ts < TIMESTAMP '2025-01-01 00:00:00'
