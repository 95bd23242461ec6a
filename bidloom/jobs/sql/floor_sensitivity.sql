WITH trials AS (
    SELECT *, unnest([0, 50, 75, 100, 125, 150, 200]) AS floor_percent FROM ${slots}
), prices AS (
    SELECT record_id, t.width || 'x' || t.height AS slot_size, floor_percent,
           max(bid) FILTER (verdict IN ('below_floor', 'survives')
               AND (t.bidfloor * (floor_percent / 100) <= 0 OR bid >= t.bidfloor * (floor_percent / 100))) AS price
    FROM trials t LEFT JOIN ${stored_judged} USING (record_id) GROUP BY ALL
)
SELECT slot_size, floor_percent, count(*) AS requests, count(price) AS fills, count(price) / count(*) AS fill_rate,
       coalesce(sum(price), 0) / 1000 AS revenue
FROM prices GROUP BY slot_size, floor_percent
