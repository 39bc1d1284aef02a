-- Trimmed prompts with their status.
WITH c AS (SELECT prompt_id, regexp_replace(prompt, '^\s+|\s+$', '', 'g') AS cleaned FROM prompts)
SELECT prompt_id, cleaned,
       CASE WHEN cleaned = '' THEN 'empty' WHEN length(cleaned) > 2000 THEN 'too_long' ELSE 'ok' END AS status
FROM c
