-- A line goes if it is in five or more documents of its source, and in more than 2% of them.
WITH lines AS (
    SELECT doc_id, source, position, line, trim(line, E' \t\n\x0b\x0c\r') AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, position)
), totals AS (
    SELECT source, count(*) AS total FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, position, line,
           count(DISTINCT doc_id) OVER (PARTITION BY lines.source, content) AS pages,
           content <> '' AND pages >= 5 AND pages / total > 0.02 AS dropped
    FROM lines JOIN totals ON lines.source IS NOT DISTINCT FROM totals.source
)
SELECT doc_id, source, count(line) AS n_lines, count(line) FILTER (dropped) AS n_dropped_lines,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '') END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
