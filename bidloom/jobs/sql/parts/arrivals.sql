-- Each impression with how far event time had passed its window's end when it arrived.
SELECT *, coalesce(max(ts_millis) OVER (ORDER BY arrived_ms, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - window_end, -1) AS overdue_ms
FROM ${served}
