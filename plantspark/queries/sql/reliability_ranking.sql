SELECT line_id, mtbf_hr, mttr_hr, n_failure_events,
    regexp_replace((availability * 100)::DECIMAL(18, 2)::VARCHAR, '0$', '') || '%'
        AS availability_text,
    if(n_failure_events > 0, rank() OVER (PARTITION BY n_failure_events > 0 ORDER BY mtbf_hr),
       NULL)::INT AS risk_rank
FROM reliability_kpis
