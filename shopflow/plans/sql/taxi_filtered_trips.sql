SELECT * FROM taxi_trips WHERE fare_amount < 30
