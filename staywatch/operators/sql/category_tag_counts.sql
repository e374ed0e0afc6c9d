-- Tags and distinct patients per category, with label and kind.
SELECT t.category, c.label, c.kind, count(*)::BIGINT AS tags, count(DISTINCT t.patient_id)::BIGINT AS patients
FROM patient_tags t LEFT JOIN categories c ON c.category = t.category
GROUP BY t.category, c.label, c.kind
