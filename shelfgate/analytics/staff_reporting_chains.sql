WITH tops AS (
    SELECT *, count(*) OVER (PARTITION BY staff_id) - 1 AS steps FROM superiors
    QUALIFY next_up IS NULL OR next_up NOT IN (SELECT staff_id FROM people)
)
SELECT staff_id, manager_id,
    CASE WHEN superior IS NULL THEN 'loop'
        WHEN next_up IS NULL THEN 'ok' ELSE 'broken' END AS chain_status,
    superior AS top_staff_id, steps::INT AS depth
FROM people LEFT JOIN tops USING (staff_id)
