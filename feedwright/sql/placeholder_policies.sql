-- Policies whose number is any casing of the placeholder (no blanks).
SELECT id, carrier_id, match_key, status
FROM policies
WHERE upper(substring(number, 1, 1)) || lower(substring(number, 2)) = 'Unknown'
