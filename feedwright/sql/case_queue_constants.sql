-- The review queue and case record type new cases are filed under.
SELECT min(CASE WHEN kind = 'Queue' AND name = 'Carrier Case Review' THEN id END) AS queue_id,
       min(CASE WHEN kind = 'RecordType' AND name = 'Policy Case' THEN id END) AS record_type_id
FROM crm_entities
