-- Every casing of the placeholder becomes Unknown; other numbers stay.
SELECT id, number,
       CASE WHEN upper(substring(number, 1, 1)) || lower(substring(number, 2)) = 'Unknown'
            THEN 'Unknown' ELSE number END AS number_out
FROM policies
