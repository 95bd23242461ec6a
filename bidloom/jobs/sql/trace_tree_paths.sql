WITH RECURSIVE spans AS ${spans}, tree AS (
    SELECT trace_id, span_id, 0 AS depth, span_name AS span_path, start_us AS root_us FROM spans WHERE parent_span_id IS NULL
    UNION ALL
    SELECT s.trace_id, s.span_id, depth + 1, span_path || '/' || span_name, root_us
    FROM tree JOIN spans s ON s.trace_id = tree.trace_id AND s.parent_span_id = tree.span_id
)
SELECT trace_id, span_id, depth IS NOT NULL AS rooted, depth, span_path, start_us - root_us AS offset_us
FROM spans LEFT JOIN tree USING (trace_id, span_id)
