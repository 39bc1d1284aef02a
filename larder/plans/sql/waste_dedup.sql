-- One waste row per event id.
SELECT DISTINCT ON (event_id) * FROM fact_waste
