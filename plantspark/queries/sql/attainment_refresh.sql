SELECT line_id, year, week, new.planned_units, new.actual_units, new.attainment_pct,
    CASE WHEN old.load_no IS NULL THEN 'inserted'
         WHEN new.load_no IS NULL THEN 'deleted'
         WHEN old.planned_units = new.planned_units AND old.actual_units = new.actual_units
         THEN 'unchanged' ELSE 'updated' END AS change_type
FROM (FROM bronze_replay WHERE load_no = 1) old
FULL JOIN (FROM bronze_replay WHERE load_no = 2) new USING (line_id, year, week)
