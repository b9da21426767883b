SELECT 'count' AS summary, CAST(count(trip_distance) AS VARCHAR) AS trip_distance, CAST(count(fare_amount) AS VARCHAR) AS fare_amount FROM taxi_trips
UNION ALL
SELECT 'mean' AS summary, CAST(avg(trip_distance) AS VARCHAR) AS trip_distance, CAST(avg(fare_amount) AS VARCHAR) AS fare_amount FROM taxi_trips
UNION ALL
SELECT 'stddev' AS summary, CAST(stddev_samp(trip_distance) AS VARCHAR) AS trip_distance, CAST(stddev_samp(fare_amount) AS VARCHAR) AS fare_amount FROM taxi_trips
UNION ALL
SELECT 'min' AS summary, CAST(min(trip_distance) AS VARCHAR) AS trip_distance, CAST(min(fare_amount) AS VARCHAR) AS fare_amount FROM taxi_trips
UNION ALL
SELECT 'max' AS summary, CAST(max(trip_distance) AS VARCHAR) AS trip_distance, CAST(max(fare_amount) AS VARCHAR) AS fare_amount FROM taxi_trips
