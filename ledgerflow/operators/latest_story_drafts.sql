-- Newest usable draft per user and month, trimmed.
WITH usable AS (
  SELECT * FROM story_drafts WHERE text IS NOT NULL AND NOT regexp_full_match(text, '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, period ORDER BY created_at DESC, draft_id DESC) AS rn FROM usable)
SELECT user_id, period, draft_id, created_at,
       regexp_replace(text, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS text
FROM ranked WHERE rn = 1
