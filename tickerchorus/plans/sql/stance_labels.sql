WITH votes AS (
    SELECT comment_id, stance, rank() OVER (PARTITION BY comment_id ORDER BY count(*) DESC) AS place
    FROM (SELECT DISTINCT * FROM annotations WHERE stance IN (-1, 0, 1))
    GROUP BY comment_id, stance
)
SELECT comment_id, min(stance) AS label FROM votes WHERE place = 1 GROUP BY comment_id HAVING count(*) = 1
