-- view: people
SELECT staff_id, min(manager_id) AS manager_id FROM staffs WHERE staff_id IS NOT NULL GROUP BY ALL

-- view: superiors
WITH RECURSIVE above AS (
    SELECT staff_id, staff_id AS superior, manager_id AS next_up FROM people
    UNION
    SELECT above.staff_id, people.staff_id, people.manager_id
    FROM above JOIN people ON people.staff_id = above.next_up
)
SELECT * FROM above
