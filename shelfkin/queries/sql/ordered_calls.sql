-- Each call with its turn, whether it clears, and the time of the last clearing call before it.
SELECT *, row_number() OVER (ORDER BY called_at, call_id) AS turn,
       max(called_at) FILTER (clears)
           OVER (ORDER BY called_at, call_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cleared_until
FROM (
    SELECT *, route IN ('message_checker', 'csv_updater') AND clean_up IS NOT DISTINCT FROM 'true' AS clears
    FROM service_calls
)
