SELECT DISTINCT station_id FROM departures
