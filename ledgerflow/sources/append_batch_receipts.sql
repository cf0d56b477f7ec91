-- One receipt per statement upload.
WITH c AS (
  SELECT batch_id, line_no, owner_id, timestamp AS raw_ts, amount AS raw_amount, is_income AS raw_flag,
         CASE WHEN timestamp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE timestamp END AS t,
         CASE WHEN amount IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE amount END AS a,
         CASE WHEN is_income IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE is_income END AS b,
         CASE WHEN category IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE category END AS category,
         CASE WHEN description IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE description END AS description,
         CASE WHEN source IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE source END AS source,
         CASE WHEN account_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE account_name END AS account_name
  FROM statement_lines),
n AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?')
         THEN TRY_CAST(replace(t, 'T', ' ') AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(a, '\s*[+-]?\d+(\.\d+)?\s*')
         THEN TRY_CAST(round_even(TRY_CAST(trim(a) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS amount,
    CASE WHEN lower(trim(b)) IN ('true', 't', 'yes', 'y') THEN true
         WHEN lower(trim(b)) IN ('false', 'f', 'no', 'n') THEN false
         WHEN regexp_full_match(lower(trim(b)), '[+-]?\d+(\.\d+)?') THEN TRY_CAST(trim(b) AS DOUBLE) <> 0 END AS is_income
  FROM c)
SELECT batch_id,
       CASE WHEN bool_and(ts IS NOT NULL AND amount IS NOT NULL AND is_income IS NOT NULL) THEN 'ok' ELSE 'rejected' END AS status,
       CASE WHEN bool_and(ts IS NOT NULL AND amount IS NOT NULL AND is_income IS NOT NULL) THEN count(*) ELSE 0 END::BIGINT AS imported,
       min(owner_id) AS user_id
FROM n GROUP BY batch_id
