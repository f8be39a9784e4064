SELECT coalesce(avg(mtbf_hr), 0) AS avg_mtbf_hr,
    coalesce(avg(mttr_hr), 0) AS avg_mttr_hr,
    coalesce(avg(availability), 0) AS avg_availability,
    coalesce(sum(n_failure_events), 0)::BIGINT AS total_failures
FROM reliability_kpis
