-- uses: clean_results
SELECT match_id, outcome,
       CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals < away_goals THEN 'A' ELSE 'D' END AS derived_outcome,
       CASE WHEN coalesce(outcome, '') = '' THEN 'missing'
            WHEN outcome = derived_outcome THEN 'agrees'
            WHEN trim(outcome, ' ') IN (derived_outcome, lower(derived_outcome)) THEN 'misspelt'
            ELSE 'conflicts' END AS verdict,
       (is_draw = 1) <> (home_goals = away_goals) AS wrong_label
FROM clean_results
