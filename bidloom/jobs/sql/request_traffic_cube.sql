SELECT grouping(country, devicetype, slot_size)::INT AS rolled_up, country, devicetype, slot_size, count(*) AS requests,
       count(DISTINCT request_id) AS request_ids, count(DISTINCT user_id) AS users, avg(greatest(bidfloor, 0)) AS avg_floor
FROM (SELECT *, device.geo.country AS country, device.devicetype AS devicetype, width || 'x' || height AS slot_size
      FROM ${slots})
GROUP BY CUBE (country, devicetype, slot_size)
HAVING count(*) > 0
