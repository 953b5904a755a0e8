"""A job that is run again in its workspace carries on, losing and repeating nothing.

Each job first sees the earlier part of the sample, then all of it, and then the same once more. It
must end with what its SQL gives for the whole sample.
"""

import pytest

from millrace import Workspace
from millrace.cli import discover_jobs
from millrace.plain_sql import get_job_sql
from millrace.streaming.jobs import OUT_OF_ORDER_MESSAGE
from tests.awkward import add_stragglers
from tests.concurrently import started_cases
from tests.support import assert_matches_sql, data_folder

# These also end as one full run does if rows turn up for days, batches or times that they are past.
JOBS_ACCEPTING_LATE_DATA = [
    "external_store_write",
    "inventory_state_stream",
    "message_ingest_restart",
    "news_articles_load",
    "rental_customer_dimension",
    "rental_fact_load",
    "retail_sales_merge",
    "schema_evolution_load",
    "shop_orders_keyed_store",
    "ticket_booking_insights",
    "travel_booking_fact",
    "travel_customer_history",
    "truck_trips_insert_once",
]
# These have published what such rows would change, and say so.
JOBS_REJECTING_LATE_DATA = {
    "customer_conditional_merge": "is past batch",
    "food_order_payment_join": OUT_OF_ORDER_MESSAGE,
    "merchant_totals_stream": "is past batch",
    "user_window_watermark_stream": OUT_OF_ORDER_MESSAGE,
}


@pytest.fixture(scope="module")
def reruns(request, spark, tmp_path_factory):
    jobs = discover_jobs()
    scratch = tmp_path_factory.mktemp("reruns")
    sample = data_folder("sf0.001")

    def rerun(name: str, add=add_stragglers) -> None:
        session = spark.newSession()
        data = scratch / add.__name__ / name / "data"
        workspace = Workspace(session, str(data.with_name("workspace")))
        for early in (True, False):
            add(sample, data, early)
            jobs[name](session, str(data), workspace)
        assert_matches_sql(
            jobs[name](session, str(data), workspace), get_job_sql(jobs[name]), sample
        )

    with started_cases(request, rerun) as outcomes:
        yield outcomes


@pytest.mark.parametrize("name", JOBS_ACCEPTING_LATE_DATA)
def test_job_takes_stragglers(request, reruns, name):
    reruns[request.node.nodeid].result()


@pytest.mark.parametrize("name", JOBS_REJECTING_LATE_DATA)
def test_job_refuses_stragglers(request, reruns, name):
    with pytest.raises(Exception, match=JOBS_REJECTING_LATE_DATA[name]):
        reruns[request.node.nodeid].result()
