-- Stored stations of metro_hub numbered by name (code points), ties and NULL names by station_id.
SELECT station_id, name, lat, lon, active,
       row_number() OVER (ORDER BY name ASC NULLS LAST, station_id)::INT AS position
FROM station_list WHERE system = 'metro_hub'
