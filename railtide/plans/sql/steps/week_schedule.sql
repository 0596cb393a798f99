-- uses: february_schedule
SELECT * FROM february_schedule WHERE service_day BETWEEN '2017-02-13' AND '2017-02-19'
