-- Policies per exact number across all carriers and statuses.
SELECT number, count(*) AS n FROM policies GROUP BY number
