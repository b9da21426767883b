SELECT 'count' AS summary, CAST(count(AirportCode) AS VARCHAR) AS AirportCode, CAST(count(TempHighF) AS VARCHAR) AS TempHighF, CAST(count(TempLowF) AS VARCHAR) AS TempLowF FROM airport_temps
UNION ALL
SELECT 'mean' AS summary, CAST(NULL AS VARCHAR) AS AirportCode, CAST(avg(TempHighF) AS VARCHAR) AS TempHighF, CAST(avg(TempLowF) AS VARCHAR) AS TempLowF FROM airport_temps
UNION ALL
SELECT 'stddev' AS summary, CAST(NULL AS VARCHAR) AS AirportCode, CAST(stddev_samp(TempHighF) AS VARCHAR) AS TempHighF, CAST(stddev_samp(TempLowF) AS VARCHAR) AS TempLowF FROM airport_temps
UNION ALL
SELECT 'min' AS summary, CAST(min(AirportCode) AS VARCHAR) AS AirportCode, CAST(min(TempHighF) AS VARCHAR) AS TempHighF, CAST(min(TempLowF) AS VARCHAR) AS TempLowF FROM airport_temps
UNION ALL
SELECT 'max' AS summary, CAST(max(AirportCode) AS VARCHAR) AS AirportCode, CAST(max(TempHighF) AS VARCHAR) AS TempHighF, CAST(max(TempLowF) AS VARCHAR) AS TempLowF FROM airport_temps
