-- Share of closed inpatient stays per admission month lasting at least 29.5 days.
SELECT date_trunc('month', admitted_at)::DATE AS month, count(*)::BIGINT AS stays,
       count(*) FILTER (WHERE date_diff('second', admitted_at, discharged_at) >= 2548800)::BIGINT AS long_stays,
       count(*) FILTER (WHERE date_diff('second', admitted_at, discharged_at) >= 2548800) / count(*)::DOUBLE AS long_share
FROM encounters
WHERE stay_type = 'I' AND admitted_at IS NOT NULL AND discharged_at IS NOT NULL AND discharged_at >= admitted_at
GROUP BY 1
