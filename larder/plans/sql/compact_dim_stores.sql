-- One catalog row per store id.
SELECT DISTINCT ON (store_id) * FROM dim_stores
