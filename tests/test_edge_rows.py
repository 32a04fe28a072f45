"""Nine hand-made flights that pin the KPI and question semantics.

The rows are made up for the test. Row 1 sits on the 15-minute boundary; row 3 flew
without an arrival delay; row 4 is delayed and cancelled; row 5 has no flight number;
row 6 forms an all-cancelled group; row 7 has an unknown origin; row 9 has no airline.
"""

from __future__ import annotations

import pytest

from contrail.operators import gold, kpis, questions, quality
from contrail.schemas import AIRLINES, AIRPORTS, FLIGHTS

COLUMNS = ["row", "month", "day", "airline", "flight_number", "origin_airport",
           "destination_airport", "scheduled_departure", "departure_delay", "arrival_delay",
           "cancelled", "cancellation_reason", "air_system_delay", "security_delay",
           "airline_delay", "late_aircraft_delay", "weather_delay"]
ROWS = [
    (1, 1, 1, "AA", 1, "LAX", "JFK", 5, 10, 15, 0, None, 5, 0, 5, 0, 5),
    (2, 1, 1, "AA", 2, "LAX", "JFK", 5, -2, -4, 0, None, None, None, None, None, None),
    (3, 1, 1, "AA", 3, "LAX", "SFO", 600, 30, None, 0, None, None, None, None, None, None),
    (4, 1, 1, "AA", 4, "LAX", "SFO", 700, 20, None, 1, "B", None, None, None, None, None),
    (5, 1, 1, "AA", None, "LAX", "JFK", 800, 0, 16, 0, None, 16, 0, 0, 0, 0),
    (6, 1, 2, "UA", 6, "SFO", "LAX", 900, None, None, 1, "A", None, None, None, None, None),
    (7, 2, 1, "DL", 7, "10397", "LAX", 1000, 40, 50, 0, None, 0, 0, 20, 20, 10),
    (8, 2, 1, "DL", 8, "JFK", "LAX", 1100, 45, 50, 0, None, 0, 0, 50, 0, 0),
    (9, 2, 1, None, 9, "JFK", "SFO", 1200, 1, 0, 0, None, None, None, None, None, None),
]
DOUBLES = {"departure_delay", "arrival_delay", "air_system_delay", "security_delay",
           "airline_delay", "late_aircraft_delay", "weather_delay"}


@pytest.fixture(scope="module")
def flights(spark):
    records = []
    for r in ROWS:
        d = dict(zip(COLUMNS, r))
        rec = {f.name: None for f in FLIGHTS.fields}
        rec.update({k: (float(v) if k in DOUBLES and v is not None else v)
                    for k, v in d.items() if k != "row"})
        rec.update(year=2015, day_of_week=4, distance=100.0 * d["row"], diverted=0,
                   tail_number=f"N{d['row']}", source_file="f.csv")
        records.append(tuple(rec[f.name] for f in FLIGHTS.fields))
    return spark.createDataFrame(records, FLIGHTS)


@pytest.fixture(scope="module")
def airlines(spark):
    return spark.createDataFrame([("AA", "Alpha"), ("UA", "Uniform"), ("DL", "Delta")], AIRLINES)


@pytest.fixture(scope="module")
def airports(spark):
    return spark.createDataFrame(
        [(c, f"{c} airport", f"{c} city", "ST", "US", 0.0, 0.0) for c in ("LAX", "JFK", "SFO")],
        AIRPORTS)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_flights_daily(flights):
    got = rows(kpis.flights_daily(flights), "year", "month", "day", "total_flights",
               "total_delayed", "total_cancelled", "avg_departure_delay", "avg_arrival_delay")
    assert got == [(2015, 1, 1, 4, 3, 1, 12.67, 9.0), (2015, 1, 2, 1, 0, 1, 0.0, 0.0),
                   (2015, 2, 1, 3, 3, 0, 28.67, 33.33)]


def test_flights_monthly(flights):
    got = rows(kpis.flights_monthly(flights), "month", "airline", "total_flights",
               "total_delayed", "total_cancelled", "avg_arrival_delay", "on_time_pct")
    assert got == [(1, "AA", 4, 3, 1, 9.0, 66.67), (1, "UA", 1, 0, 1, 0.0, 0.0),
                   (2, "DL", 2, 2, 0, 50.0, 0.0)]


def test_flights_by_airport(flights):
    got = rows(kpis.flights_by_airport(flights), "origin_airport", "total_departures",
               "total_delayed", "total_cancelled", "avg_departure_delay", "pct_weather_delay")
    assert got == [("10397", 1, 1, 0, 40.0, 20.0), ("JFK", 2, 2, 0, 23.0, 0.0),
                   ("LAX", 4, 3, 1, 12.67, 16.13), ("SFO", 1, 0, 1, 0.0, 0.0)]


def test_daily_partials_merge_to_daily(flights):
    merged = rows(kpis.merge_daily_partials(kpis.kpi_partials_by_file(flights)),
                  "year", "month", "day", "total_flights", "avg_departure_delay")
    direct = rows(kpis.flights_daily(flights), "year", "month", "day", "total_flights",
                  "avg_departure_delay")
    assert merged == direct


def test_questions(flights):
    assert rows(questions.top_routes(flights, k=2), "origin_airport", "destination_airport",
                "total_flights") == [("LAX", "JFK", 3), ("LAX", "SFO", 2)]
    got = questions.top_cancelling_airlines(flights).collect()
    assert [tuple(r) for r in got] == [("UA", 1, 1, 100.0), ("AA", 5, 1, 20.0),
                                       ("DL", 2, 0, 0.0), (None, 1, 0, 0.0)]
    assert rows(questions.cancellations_by_reason(flights), "cancellation_reason", "total") \
        == [("A", 1), ("B", 1)]
    assert rows(questions.avg_delay_by_month(flights), "month", "avg_departure_delay") \
        == [(1, 20.0), (2, 28.67)]
    assert [tuple(r) for r in questions.top_weather_airports(flights).collect()] == \
        [("10397", 10.0), ("LAX", 5.0), ("JFK", 0.0)]


def test_worst_delay_keeps_ties_and_all_null_groups(flights):
    got = sorted(r.flight_number if r.flight_number is not None else 0
                 for r in questions.worst_delay_per_airline(flights).collect())
    # Rows 5 (no flight number), 6, 7, 8 and 9.
    assert got == [0, 6, 7, 8, 9]


def test_month_over_month(flights):
    totals = kpis.monthly_totals(kpis.flights_monthly(flights))
    got = [tuple(r) for r in questions.month_over_month(totals).orderBy("month").collect()]
    assert got == [(1, 5, None, None), (2, 2, -3, -60.0)]


def test_first_departures_breaks_ties(flights):
    got = questions.first_departures(flights, n=3).where("origin_airport = 'LAX'").collect()
    assert sorted((r.rn, r.flight_number) for r in got) == [(1, 1), (2, 2), (3, 3)]


def test_gold_keeps_unmatched(flights, airlines, airports):
    g = gold.gold_flights(flights, airlines, airports)
    assert g.count() == 9
    unknown = g.where("origin_airport = '10397'").first()
    assert unknown.origin_airport_name is None and unknown.origin_city is None
    assert g.where("airline_name IS NULL").count() == 1


def test_foreign_key_violation(flights, airlines, airports):
    got = [tuple(r) for r in quality.foreign_key_violations(flights, airlines, airports).collect()]
    assert got == [("origin_airport", "10397", 1)]


def test_quality_gate_raises_on_unknown_airport(flights, airlines, airports):
    report = quality.quality_report(flights, airlines, airports)
    with pytest.raises(quality.QualityGateError):
        quality.gate(report)
    clean = flights.where("origin_airport <> '10397'")
    quality.gate(quality.quality_report(clean, airlines, airports))


def test_preview_and_union(flights):
    from contrail.operators.cleaning import union_batches
    from contrail.operators.sampling import preview

    first = [r.scheduled_departure for r in preview(flights, 2, ["scheduled_departure"]).collect()]
    last = [r.scheduled_departure for r in
            preview(flights, 2, ["scheduled_departure"], last=True).collect()]
    assert first == [5, 5] and last == [1100, 1200]
    assert preview(flights, 3).count() == 3
    assert union_batches([flights, flights]).count() == 18
