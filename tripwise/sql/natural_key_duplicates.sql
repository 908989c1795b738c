SELECT started_at, ended_at, start_station_id, end_station_id, count(*) AS row_count,
       count(DISTINCT (duration, start_station_name, start_station_description, start_station_latitude,
                       start_station_longitude, end_station_name, end_station_description,
                       end_station_latitude, end_station_longitude)) AS variants
FROM bike_trips
GROUP BY started_at, ended_at, start_station_id, end_station_id
HAVING count(*) > 1
