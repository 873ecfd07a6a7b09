"""Properties on generated rows: cleaning agrees with a plain reading of the rules,
is idempotent and keeps a sub-multiset; enrichment keeps the row count."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import data_dir
from tests.rows import T0, trip, trips_df
from tripyard.operators.cleaning import clean_trips, rejected_trips
from tripyard.plans import warehouse_jobs
from tripyard.sources import tables

amounts = st.sampled_from([None, float("nan"), -1.0, 0.0, 0.01, 12.5, 1e9])
counts = st.sampled_from([None, -1, 0, 1, 4])
offsets = st.sampled_from([None, -60, 0, 1, 600])

rows = st.lists(
    st.tuples(counts, amounts, amounts, amounts, offsets).map(
        lambda t: trip(
            passenger_count=t[0],
            trip_distance=t[1],
            fare_amount=t[2],
            total_amount=t[3],
            tpep_dropoff_datetime=None if t[4] is None else T0 + dt.timedelta(seconds=t[4]),
        )
    ),
    min_size=1,
    max_size=12,
)


def _passes(r) -> bool:
    def pos(x):
        return x is not None and not math.isnan(x) and x > 0

    return (
        r[3] is not None and r[3] >= 1
        and pos(r[4]) and pos(r[10]) and pos(r[16])
        and r[2] is not None and r[1] < r[2]
    )


def _key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_cleaning_matches_the_rules_on_generated_rows(spark, generated):
    df = trips_df(spark, generated)
    kept = sorted(_key(tuple(r)) for r in clean_trips(df).collect())
    assert kept == sorted(_key(r) for r in generated if _passes(r))
    assert sorted(_key(tuple(r)) for r in clean_trips(clean_trips(df)).collect()) == kept
    assert rejected_trips(df).count() == len(generated) - len(kept)


def test_enrichment_keeps_every_stored_trip(spark):
    root = data_dir("odd")
    assert warehouse_jobs.enriched_trips(spark, root).count() == tables.warehouse_trips(spark, root).count()
