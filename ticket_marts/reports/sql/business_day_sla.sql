-- uses: tickets_clean, dim_calendar
WITH spans AS (
    SELECT
        ticket_id, sla_target_hours, epoch_us(created_at) AS since,
        epoch_us(coalesce(resolved_at, TIMESTAMP '2025-04-01')) AS until
    FROM tickets_clean
), days_off AS (
    SELECT epoch_us(calendar_date::TIMESTAMP) AS dawn, dawn + 86400000000 AS dusk
    FROM dim_calendar WHERE is_weekend OR is_holiday
), measured AS (
    SELECT
        ticket_id, sla_target_hours,
        CASE WHEN until >= since THEN until - since END AS elapsed,
        (
            SELECT coalesce(sum(least(until, dusk) - greatest(since, dawn)), 0)
            FROM days_off WHERE dawn < until AND dusk > since
        ) AS stopped
    FROM spans
)
SELECT
    ticket_id, elapsed / 3.6e9 AS elapsed_hours, (elapsed - stopped) / 3.6e9 AS business_hours,
    sla_target_hours,
    CASE WHEN elapsed - stopped > sla_target_hours * 3600000000 THEN 1 ELSE 0 END
        AS business_breached_flag
FROM measured
