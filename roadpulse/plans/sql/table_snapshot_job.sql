-- Every stored row, unchanged, stamped with the snapshot time 2019-01-02 03:04:05.
SELECT *, '20190102T030405' AS stamp FROM stored_events
