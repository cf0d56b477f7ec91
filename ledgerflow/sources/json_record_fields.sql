-- Typed fields of every received JSON record.
WITH j AS (
  SELECT record_id, owner_id, payload,
         coalesce(json_type(CASE WHEN json_valid(payload) THEN payload ELSE '0' END) = 'OBJECT', false) AS parsed
  FROM txn_records),
f AS (
  SELECT record_id, owner_id, parsed,
         json_extract_string(CASE WHEN parsed THEN payload ELSE '{}' END, '$.timestamp') AS t,
         json_extract_string(CASE WHEN parsed THEN payload ELSE '{}' END, '$.amount') AS a,
         json_extract_string(CASE WHEN parsed THEN payload ELSE '{}' END, '$.currency') AS currency_raw,
         json_extract_string(CASE WHEN parsed THEN payload ELSE '{}' END, '$.description') AS description,
         json_extract_string(CASE WHEN parsed THEN payload ELSE '{}' END, '$.source') AS source,
         json_extract_string(CASE WHEN parsed THEN payload ELSE '{}' END, '$.account_name') AS account_name,
         json_extract_string(CASE WHEN parsed THEN payload ELSE '{}' END, '$.is_income') AS b,
         json_extract_string(CASE WHEN parsed THEN payload ELSE '{}' END, '$.category') AS category
  FROM j),
v AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(a, '\s*[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\s*')
         THEN TRY_CAST(round_even(TRY_CAST(trim(a) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS amount,
    CASE WHEN b IS NULL THEN false WHEN lower(b) = 'true' THEN true WHEN lower(b) = 'false' THEN false END AS is_income
  FROM f)
SELECT record_id, owner_id, parsed, ts, amount,
       CASE WHEN parsed THEN coalesce(currency_raw, 'INR') END AS currency,
       description, source, account_name, CASE WHEN parsed THEN is_income END AS is_income, category
FROM v
