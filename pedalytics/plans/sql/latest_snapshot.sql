-- Every row of each system's last poll.
SELECT p.* FROM station_polls p
JOIN (SELECT system, max(datetime) AS datetime FROM station_polls GROUP BY system) l USING (system, datetime)
