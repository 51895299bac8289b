-- Loaded events open at 2018-06-30 23:59:59 and hours open by then.
SELECT event_id, event_category, facility,
  (epoch_us(TIMESTAMP '2018-06-30 23:59:59') - epoch_us(creation)) / 3600000000.0 AS hours_open
FROM loaded WHERE creation <= TIMESTAMP '2018-06-30 23:59:59'
  AND (close_time IS NULL OR close_time > TIMESTAMP '2018-06-30 23:59:59')
