WITH runs AS (
    SELECT
        * EXCLUDE (status),
        coalesce(upper(lower(regexp_replace(
            status, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
        ))), 'UNKNOWN') AS logged
    FROM run_log
    WHERE run_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY entry_id DESC) = 1
)
SELECT
    run_id, pipeline_name,
    CASE
        WHEN logged = 'RUNNING' AND EXISTS (
            SELECT 1 FROM runs later
            WHERE later.pipeline_name = r.pipeline_name AND later.started_at > r.started_at
        ) THEN 'INTERRUPTED'
        ELSE logged
    END AS status,
    started_at, finished_at,
    CASE WHEN finished_at >= started_at THEN
        (epoch_us(finished_at) - epoch_us(started_at))::DOUBLE / 1e6
    END AS duration_seconds,
    CASE WHEN logged = 'FAILED' THEN message END AS failure_message
FROM runs r
