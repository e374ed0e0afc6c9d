-- Patients with two or more open inpatient stays.
SELECT patient_id, count(*)::BIGINT AS open_stays, min(admitted_at) AS oldest_admitted_at
FROM encounters WHERE stay_type = 'I' AND discharge_date IS NULL
GROUP BY patient_id HAVING count(*) >= 2
