SELECT * FROM oee_daily
