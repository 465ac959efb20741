"""Landed JSON responses read into the table shapes the jobs consume."""

import json

from pitchside.sources.feed import current_matches, read_match_json
from pitchside.sources.fixtures import envelope_verdict, fixture_flatten, read_fixture_json


def test_match_json_responses_give_current_matches(spark, tmp_path):
    # Made-up responses of the feed for one league season, the second correcting a score.
    folder = tmp_path / "competition=TPL" / "season=2022"
    folder.mkdir(parents=True)

    def match(mid, status, home, away, hg, ag, winner):
        return {
            "id": mid, "utcDate": "2022-08-06T16:00:00+01:00", "status": status, "matchday": 1,
            "homeTeam": {"id": 1, "shortName": home}, "awayTeam": {"id": 2, "shortName": away},
            "score": {"winner": winner, "fullTime": {"home": hg, "away": ag}, "halfTime": {"home": None, "away": None}},
        }

    (folder / "a.json").write_text(json.dumps({
        "fetch_id": 1, "fetched_at": "2022-08-06T17:00:00Z",
        "matches": [match(10, "FINISHED", "Dolley FC ", "Wex", 1, 0, "HOME_TEAM")],
    }))
    (folder / "b.json").write_text(json.dumps({
        "fetch_id": 2, "fetched_at": "2022-08-07T09:00:00Z",
        "matches": [match(10, "FINISHED", "Dolley FC", "Wex", 1, 1, "DRAW")],
    }))
    feed = read_match_json(spark, str(tmp_path))
    aliases = spark.createDataFrame([("Dolley FC", "Dolley")], "name string, alias string")
    rows = current_matches(feed, aliases).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["competition"], r["season"], r["home_team"], r["home_goals"], r["away_goals"], r["winner"]) == (
        "TPL", 2022, "Dolley", 1, 1, "DRAW"
    )


def test_fixture_json_envelopes_keep_counts_and_errors(spark, tmp_path):
    # Made-up envelopes: one fine, one failed request.
    fixture = {
        "fixture": {"id": 5, "referee": None, "timezone": "UTC", "date": "2021-08-13T19:00:00+00:00",
                    "timestamp": 1628881200, "venue": {"id": None, "name": "Park", "city": "X"},
                    "status": {"long": "Match Finished", "short": "FT", "elapsed": 90}},
        "league": {"id": 39, "name": "L", "country": "C", "season": 2021, "round": "Regular Season - 1"},
        "teams": {"home": {"id": 1, "name": "A", "winner": True}, "away": {"id": 2, "name": "B", "winner": False}},
        "goals": {"home": 2, "away": 1},
        "score": {"halftime": {"home": 1, "away": 1}, "fulltime": {"home": 2, "away": 1}},
    }
    (tmp_path / "ok.json").write_text(json.dumps({
        "get": "fixtures", "parameters": {"league": "39", "season": "2021"}, "errors": [],
        "results": 1, "response": [fixture], "fetched_at": "2022-06-01T00:00:00Z",
    }))
    (tmp_path / "failed.json").write_text(json.dumps({
        "get": "fixtures", "parameters": {"league": "39", "season": "2020"},
        "errors": ["rateLimit: too many requests"], "results": 0, "response": [],
        "fetched_at": "2022-06-01T00:00:00Z",
    }))
    pages = read_fixture_json(spark, str(tmp_path))
    verdicts = sorted((r["season"], r["verdict"]) for r in envelope_verdict(pages).collect())
    assert verdicts == [(2020, "error"), (2021, "ok")]
    flat = fixture_flatten(pages).collect()
    assert [(r["fixture_id"], r["results"], r["home_goals"], r["ht_away"]) for r in flat] == [(5, 1, 2, 1)]
