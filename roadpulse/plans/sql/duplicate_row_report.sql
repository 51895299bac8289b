-- Per fetch run: records, distinct records, repeats and distinct ids.
WITH d AS (SELECT batch_id, count(*) AS distinct_records FROM (SELECT DISTINCT * FROM raw_events) GROUP BY batch_id),
a AS (SELECT batch_id, count(*) AS records, count(DISTINCT id) AS events FROM raw_events GROUP BY batch_id)
SELECT a.batch_id, a.records, d.distinct_records, a.records - d.distinct_records AS repeats, a.events
FROM a JOIN d ON a.batch_id = d.batch_id
