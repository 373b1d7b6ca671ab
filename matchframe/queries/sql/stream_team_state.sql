-- uses: team_history
SELECT team, max(match_date) AS last_played,
       avg(points) FILTER (from_end <= 5) AS ppg_recent,
       avg(gf) FILTER (from_end <= 5) AS gf_recent,
       avg(ga) FILTER (from_end <= 5) AS ga_recent,
       coalesce(sum(points) FILTER (age <= 300), 0)::BIGINT AS season_points,
       coalesce(sum(gf::BIGINT - ga) FILTER (age <= 300), 0)::BIGINT AS season_gd,
       count(*) FILTER (age <= 300) AS games_played
FROM (
    SELECT *, DATE '2025-04-01' - match_date AS age,
           row_number() OVER (PARTITION BY team ORDER BY match_date DESC, match_id DESC, venue) AS from_end
    FROM team_history
    WHERE match_date < DATE '2025-04-01'
)
GROUP BY team
