-- Invalid JSON records with every reason, sorted.
WITH j AS (
  SELECT record_id, owner_id, payload,
         coalesce(json_type(CASE WHEN json_valid(payload) THEN payload ELSE '0' END) = 'OBJECT', false) AS parsed
  FROM txn_records),
f AS (
  SELECT record_id, owner_id, parsed, json_type(CASE WHEN parsed THEN payload ELSE '{}' END, '$.description') AS described,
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
  FROM f),
r AS (
  SELECT record_id, owner_id, list_sort(list_filter([
    CASE WHEN NOT parsed THEN 'malformed' END,
    CASE WHEN parsed AND t IS NULL THEN 'missing_timestamp' END,
    CASE WHEN parsed AND t IS NOT NULL AND ts IS NULL THEN 'bad_timestamp' END,
    CASE WHEN parsed AND a IS NULL THEN 'missing_amount' END,
    CASE WHEN parsed AND a IS NOT NULL AND amount IS NULL THEN 'bad_amount' END,
    CASE WHEN parsed AND description IS NULL THEN 'missing_description' END,
    CASE WHEN parsed AND description IS NOT NULL AND described <> 'VARCHAR' THEN 'bad_description' END,
    CASE WHEN parsed AND b IS NOT NULL AND is_income IS NULL THEN 'bad_is_income' END], lambda x: x IS NOT NULL)) AS reasons
  FROM v)
SELECT record_id, owner_id, reasons FROM r WHERE len(reasons) > 0
