-- uses: result_file_lines
WITH numbers AS (
    SELECT *, [CASE WHEN isfinite(number) THEN number END
               FOR number IN [try_cast(fields[list_position(header, name)] AS DOUBLE)
                              FOR name IN ['FTHG', 'FTAG', 'B365H', 'B365D', 'B365A']]] AS numbers
    FROM result_file_lines
    WHERE line_no > 1
)
SELECT file_name,
       fields[list_position(header, 'Date')] AS date_text,
       fields[list_position(header, 'HomeTeam')] AS home,
       fields[list_position(header, 'AwayTeam')] AS away,
       CASE WHEN numbers[1] = floor(numbers[1]) THEN try_cast(numbers[1] AS INT) END AS home_goals,
       CASE WHEN numbers[2] = floor(numbers[2]) THEN try_cast(numbers[2] AS INT) END AS away_goals,
       fields[list_position(header, 'FTR')] AS outcome,
       numbers[3] AS odds_home, numbers[4] AS odds_draw, numbers[5] AS odds_away
FROM numbers
