-- uses: settle_forecasts
SELECT *, (draw_prob - is_draw) ** 2 AS squared_error,
       -ln(abs(1 - is_draw - least(greatest(draw_prob, 2 ** (-52)), 1 - 2 ** (-52)))) AS surprise
FROM settle_forecasts
