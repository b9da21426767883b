SELECT count(*) AS row_count, count(*) > 5 AS passed FROM taxi_trips
