"""Brute-force reference implementations used to verify the distributed computations."""

from datetime import UTC, date, datetime, time

from matchframe.settings import FeatureSettings


def get_team_games(records: list[dict], team: str) -> list[tuple[date, int, int, int]]:
    """Return a team's games as ``(date, points, goals for, goals against)``, oldest first."""
    games = []
    for record in sorted(
        records, key=lambda record: (record["match_date"], record["match_id"])
    ):
        for side, opponent_side in (("home", "away"), ("away", "home")):
            if record[side] == team:
                scored = record[f"{side}_goals"]
                conceded = record[f"{opponent_side}_goals"]
                games.append(
                    (
                        record["match_date"],
                        3 * (scored > conceded) + (scored == conceded),
                        scored,
                        conceded,
                    )
                )
    return games


def features(
    records: list[dict], fixture: dict, settings: FeatureSettings = FeatureSettings()
) -> tuple:
    """Compute the ten feature values for one fixture."""
    match_date = fixture["match_date"]
    history = [record for record in records if record["match_date"] < match_date]
    forms, totals = [], []
    for side in ("home", "away"):
        games = get_team_games(history, fixture[side])
        recent_games = games[-settings.form_games :]
        forms.append(
            [
                (
                    sum(game[i] for game in recent_games) / len(recent_games)
                    if recent_games
                    else settings.form_prior
                )
                for i in (1, 2, 3)
            ]
        )
        window_games = [
            game for game in games if (match_date - game[0]).days <= settings.span_days
        ]
        totals.append(
            [
                sum(game[1] for game in window_games),
                sum(game[2] - game[3] for game in window_games),
                len(window_games),
            ]
        )
    team_pair = {fixture["home"], fixture["away"]}
    h2h_draw_flags = [
        record["outcome"] == "D"
        for record in history
        if {record["home"], record["away"]} == team_pair
    ]
    return (
        *(abs(forms[0][i] - forms[1][i]) for i in range(3)),
        forms[0][1] + forms[1][1],
        *(float(abs(totals[0][i] - totals[1][i])) for i in range(2)),
        forms[0][0],
        forms[1][0],
        (
            sum(h2h_draw_flags) / len(h2h_draw_flags)
            if h2h_draw_flags
            else settings.h2h_prior
        ),
        min(totals[0][2], totals[1][2]),
    )


def reference_point_in_time_features(
    records: list[dict], match: dict, settings: FeatureSettings
) -> tuple:
    """Return the features from records loaded before the match date, followed by the count of late-arriving games."""
    cutoff = datetime.combine(match["match_date"], time(), UTC)
    available_records = [record for record in records if record["loaded_at"] < cutoff]
    late_records = [
        r
        for r in records
        if r["loaded_at"] >= cutoff and r["match_date"] < match["match_date"]
    ]
    return *features(available_records, match, settings), len(
        get_team_games(late_records, match["home"])
        + get_team_games(late_records, match["away"])
    )


def reference_isotonic_fit(points: list[tuple[float, int, int]]) -> dict[float, float]:
    """Fit an isotonic regression to ``(probability, forecasts, draws)`` points using the max-min formula."""
    points = sorted(points)

    def draw_rate(start: int, stop: int) -> float:
        return sum(point[2] for point in points[start:stop]) / sum(
            point[1] for point in points[start:stop]
        )

    def fitted_value(index: int) -> float:
        stops = range(index + 1, len(points) + 1)
        return max(
            min(draw_rate(start, stop) for stop in stops) for start in range(index + 1)
        )

    return {point[0]: fitted_value(index) for index, point in enumerate(points)}
