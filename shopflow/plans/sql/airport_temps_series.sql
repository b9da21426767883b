SELECT AirportCode, Date, TempHighF FROM airport_temps ORDER BY AirportCode, Date
