-- uses: training_set_backfill
SELECT * FROM training_set_backfill WHERE service_day = '2017-02-15'
