"""The three visit reports on small hand-made tables with ties, gaps, NULLs and fan-out.

All rows are made up for the test.
"""

import pytest

YEARLY = [
    ("Alder", "North", "ME", "2018", "100"), ("Alder", "North", "ME", "2019", "90"),
    ("Alder", "North", "ME", "2019", "60"), ("Alder", "North", "ME", "2020", "150"),
    ("Alder", "North", "ME", "2022", "40"), ("Birch", "West", "UT", "2019", "30"),
    ("Birch", "West", "AZ", "2019", "20"), ("Birch", "West", "UT", "2020", None),
    ("Birch", "West", "UT", "2021", "70"), ("Cedar", "South", "TX", "2020", None),
    ("Dune", "South", "FL", "2020", "3000000000"), (None, "South", "FL", "2020", "5"),
]
MONTHLY = [
    ("Alder", "ALDE", "Park", "North", "ME", "2018", "1", "10"),
    ("Alder", "ALDE", "Park", "North", "ME", "2018", "2", "20"),
    ("Alder", "ALDE", "Park", "North", "ME", "2018", "2", "5"),
    ("Alder", "ALDE", "Park", "North", "ME", "2018", "10", "65"),
    ("Birch", "BIRC", "Park", "West", "UT", "2019", "7", "50"),
    ("Elm", "ELMM", "Park", "North", "VT", "2019", "1", "9"),
]
ACTIVITIES = [
    ("ME", "alde", "Park", "Alder", "https://example.org/alde", "Ald", "007", "Hiking"),
    ("AZ,UT", "birc", None, "Birch", "https://example.org/birc", "Bir", "007", "Hiking"),
    ("TX", "ceda", None, "Cedar", None, "Ced", "007", "Hiking"),
    ("ME", "alde", "Park", "Alder", "https://example.org/alde", "Ald", "010", "Stargazing"),
    ("FL", "dune", "Park", "dune", "https://example.org/dune", "Dun", "010", "Stargazing"),
]
Y_SCHEMA = "ParkName string, Region string, State string, Year string, RecreationVisits string"
M_SCHEMA = ("ParkName string, UnitCode string, ParkType string, Region string, State string, "
            "Year string, Month string, RecreationVisits string")
A_SCHEMA = ("park_states string, park_parkCode string, park_designation string, park_fullName string, "
            "park_url string, park_name string, id string, name string")


@pytest.fixture
def yearly(spark):
    return spark.createDataFrame(YEARLY, Y_SCHEMA)


def test_growth_streak_ending_on_a_null_year(spark):
    from parklens.plans.visits import growth_streaks
    rows = [("Fir", "R", "S", "2019", "50"), ("Fir", "R", "S", "2020", "40"), ("Fir", "R", "S", "2021", "60"),
            ("Fir", "R", "S", None, "90"), ("Oak", "R", "S", "2001", "5"), ("Oak", "R", "S", "2003", "6"),
            ("Oak", "R", "S", "2004", "4"), ("Oak", "R", "S", "2005", "7"), ("Ash", "R", "S", "2001", "5")]
    got = {r.ParkName: tuple(r)[1:] for r in growth_streaks(spark.createDataFrame(rows, Y_SCHEMA)).collect()}
    # A missing year does not break a run; the earlier of two equal runs wins; NULL years sort last.
    assert got == {"Fir": (2, "2021", None), "Oak": (1, "2003", "2003")}
