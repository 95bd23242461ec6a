WITH timed AS (
    SELECT *, start_us + greatest(duration_us, 0) AS end_us FROM ${spans}
), edges AS (
    SELECT p.trace_id, p.span_id, least(greatest(unnest([c.start_us, c.end_us]), p.start_us), p.end_us) AS edge,
           unnest([1, -1]) AS change
    FROM timed p JOIN timed c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id AND c.span_id <> p.span_id
), stretches AS (
    SELECT trace_id, span_id, lead(edge) OVER along - edge AS length, sum(change) OVER along AS children
    FROM edges WINDOW along AS (PARTITION BY trace_id, span_id ORDER BY edge)
), own AS (
    SELECT *, end_us - start_us - coalesce(covered, 0) AS own_us
    FROM timed LEFT JOIN (SELECT trace_id, span_id, sum(length) AS covered FROM stretches WHERE children > 0 GROUP BY ALL)
        USING (trace_id, span_id)
)
SELECT service, span_name, count(*) AS spans, sum(end_us - start_us)::BIGINT AS total_us,
       sum(own_us)::BIGINT AS self_us, max(own_us)::BIGINT AS max_self_us
FROM own GROUP BY ALL
