WITH items AS (
    SELECT user_id, unnest(club_months) AS item FROM dim_users
), earned AS (
    SELECT user_id, if(item.year = 2024, item.month, NULL) AS month,
           (coalesce(item.games_played, 0) + coalesce(item.entry_fees_paid, 0)) * 100
               + coalesce(item.adjust_points, 0) AS points
    FROM items
), totals AS (
    SELECT user_id, sum(points) FILTER (month = 4)::BIGINT AS points_previous,
           sum(points) FILTER (month = 5)::BIGINT AS points_current,
           sum(points) FILTER (month = 6)::BIGINT AS points_next
    FROM earned GROUP BY ALL
)
SELECT *, CASE WHEN COLUMNS('points_(\w+)') >= 500000 THEN 'PLATINUM'
               WHEN COLUMNS('points_(\w+)') >= 250000 THEN 'GOLD'
               WHEN COLUMNS('points_(\w+)') >= 100000 THEN 'SILVER'
               WHEN COLUMNS('points_(\w+)') IS NOT NULL THEN 'MEMBER' END AS "tier_\1"
FROM totals
