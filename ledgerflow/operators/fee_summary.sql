-- Count and total of fee-like expenses per user and month.
SELECT user_id, strftime(ts, '%Y-%m') AS period,
       count(*) FILTER (WHERE NOT is_income AND coalesce(regexp_matches(lower(description), 'fee|charge|penalty|fine|interest'), false)) AS fee_count,
       coalesce(sum(amount) FILTER (WHERE NOT is_income AND coalesce(regexp_matches(lower(description), 'fee|charge|penalty|fine|interest'), false)), 0)::DECIMAL(28,2) AS fee_total
FROM txns GROUP BY 1, 2
