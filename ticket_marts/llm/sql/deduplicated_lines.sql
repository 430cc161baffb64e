WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), filled AS (
    SELECT
        doc_id, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
        row_number() OVER (PARTITION BY doc_id ORDER BY place) AS number
    FROM lines
    WHERE content <> ''
), windows AS (
    SELECT doc_id, number, content, lead(content) OVER w AS second, lead(content, 2) OVER w AS third
    FROM filled
    WINDOW w AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT doc_id, number FROM windows
    WHERE third IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content, second, third ORDER BY doc_id, number) > 1
), covered AS (
    SELECT DISTINCT doc_id, number + unnest([0, 1, 2]) AS number, true AS removed FROM later
), cleaned AS (
    SELECT
        doc_id,
        string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL) AS rest,
        count(number) AS n_lines,
        count(removed) AS n_removed_lines
    FROM lines LEFT JOIN filled USING (doc_id, place) LEFT JOIN covered USING (doc_id, number)
    GROUP BY doc_id
)
SELECT
    doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text, n_lines, n_removed_lines
FROM documents JOIN cleaned USING (doc_id)
