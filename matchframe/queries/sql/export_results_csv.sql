-- uses: clean_results
SELECT strftime(match_date, '%d/%m/%Y') AS date_text, home, away, home_goals, away_goals,
       nullif(outcome, '') AS outcome, odds_home, odds_draw, odds_away
FROM clean_results
