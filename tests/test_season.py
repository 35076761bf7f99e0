"""Opening a season, assigning coaches and taking in CSV deliveries on small tables.

All names and figures are made up for the tests.
"""

from __future__ import annotations

from matchday.operators import changes
from tests.helpers import small_dataset, table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_next_season_is_opened_once(spark):
    ds = small_dataset(spark).replace(
        league=table(spark, "league", [(0, "Premier", "22/23"), (3, "Cup", "22/23"),
                                       (5, "PREMIÉR", "22/23"), (7, "cup", "23/24")]),
        club=table(spark, "club", [(0, "A", "AAA", 0, None, None), (1, "B", "AAA", 3, None, None),
                                   (2, "C", "AAA", 5, None, None), (3, "D", "AAA", 99, None, None),
                                   (4, "E", "AAA", None, None, None)]))
    first = changes.open_next_season(ds, "22/23", "23/24")
    # The cup is there already, and the second spelling of the league repeats the first.
    assert _rows(first.dataset["league"].where("league_id > 7")) == [(8, "Premier", "23/24")]
    assert {r.club_id: (r.league_id, r.moved) for r in first.report.collect()} == {
        0: (8, True), 1: (7, True), 2: (8, True), 3: (99, False), 4: (None, False)}
    second = changes.open_next_season(first.dataset, "22/23", "23/24")
    assert _rows(second.dataset["league"]) == _rows(first.dataset["league"])
    assert not any(r.moved for r in second.report.collect())


def test_clubs_and_coaches_agree_afterwards(spark):
    ds = small_dataset(spark)
    ds = ds.replace(coach=ds["coach"].union(table(spark, "coach", [
        (5, "Eve", "Far", None, None, 77), (6, "Flo", "Near", None, None, 2),
        (7, "Gus", "Near", None, None, 2)])))
    first = changes.assign_club_coaches(ds)
    assert _rows(first.report) == [(0, 0, False), (1, None, False), (2, 6, True)]
    assert {r.coach_id: r.club_id for r in first.dataset["coach"].collect()} == {
        0: 0, 1: None, 2: None, 5: 77, 6: 2, 7: None}
    assert {r.club_id: r.coach_id for r in first.dataset["club"].collect()} == {
        0: "0.0", 1: None, 2: "6.0"}
    second = changes.assign_club_coaches(first.dataset)
    assert not any(r.changed for r in second.report.collect())
    assert _rows(second.dataset["coach"].select("coach_id", "club_id").dropna()) == [
        (0, 0), (5, 77), (6, 2)]
