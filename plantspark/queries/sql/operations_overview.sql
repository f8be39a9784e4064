SELECT coalesce(avg(oee), 0) AS overall_oee,
    coalesce(avg(availability), 0) AS overall_availability,
    coalesce(avg(performance), 0) AS overall_performance,
    (SELECT coalesce(avg(attainment_pct), 0) FROM production_attainment) AS avg_attainment_pct
FROM oee_daily
