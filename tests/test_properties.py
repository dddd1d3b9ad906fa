"""Generated source tables with odd values: the band report equals its SQL statement."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tempbands.plans.report import BAND_REPORT_SQL, band_report
from tests.builders import frames, ts, write_folder
from tests.compare import assert_same_rows, duck_from_folder

# Places, kelvin values and day texts made up for the test; the kelvin values
# include both sides of band edges, NaN and NULL, the days a malformed text.
PLACES = [("AA", "North"), ("AA", "north"), ("BB", "South"), (None, "South"), ("CC", None)]
KELVIN = [None, float("nan"), 0.0, 255.37222222222223, 255.37222222222226, 283.15, 283.15000000000003, 290.0, 320.0]
DAY_TEXTS = ["20200101", "20200102", "2020-01-01", ""]
DAYS = ["2020-01-01", "2020-01-02", "2020-01-03"]

stores = st.lists(st.tuples(st.integers(1, 4), st.sampled_from(PLACES)), min_size=1, max_size=6)
readings = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from(DAY_TEXTS), st.sampled_from(["TMAX", "TMIN"]), st.sampled_from(KELVIN)),
    min_size=1,
    max_size=15,
)
sales = st.lists(
    st.tuples(
        st.integers(1, 5),
        st.one_of(st.none(), st.integers(1, 3)),
        st.sampled_from(DAYS),
        st.one_of(st.none(), st.decimals(-50, 500, places=2, allow_nan=False, allow_infinity=False)),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(stores=stores, readings=readings, sales=sales)
def test_band_report_matches_sql_on_generated_tables(spark, stores, readings, sales):
    store_rows = [(s, None if p[0] is None or p[1] is None else f"{p[0]} {p[1]}") for s, p in stores]
    station_rows = [(f"S{i}", state, name) for i, (state, name) in enumerate(PLACES)]
    reading_rows = [(f"S{i}", day, kind, value, ts("2020-01-05")) for i, day, kind, value in readings]
    sales_rows = [(s, d, day, v, ts("2020-01-05")) for s, d, day, v in sales]
    folder = write_folder(
        frames(spark, store_rows, station_rows, reading_rows, sales_rows),
        os.path.join(tempfile.mkdtemp(prefix="tempbands-prop-"), "src"),
    )
    assert_same_rows(band_report(spark, folder), duck_from_folder(folder), BAND_REPORT_SQL)
