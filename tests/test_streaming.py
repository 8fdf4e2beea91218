"""Streaming jobs on small made-up inputs, with a restart between arrival waves."""
import datetime as dt
import json
from decimal import Decimal

from lakemark.operators.warehouse import Warehouse
from lakemark.session import new_workspace
from lakemark.streaming import cart_stream, sales_stream

TS = dt.datetime


def _sales_rows():
    # Made-up sales rows; one is an exact repeat, one has no sale day, one is late.
    return [
        (1, 1, 1, 999, TS(2020, 1, 1), Decimal("1.00"), Decimal("10.00"), TS(2020, 1, 1, 5)),
        (1, 1, 1, 999, TS(2020, 1, 1), Decimal("1.00"), Decimal("10.00"), TS(2020, 1, 1, 5)),
        (2, 1, 2, 999, None, Decimal("1.00"), Decimal("5.50"), TS(2020, 1, 2)),
        (3, 2, 2, 999, TS(2019, 6, 1), Decimal("2.00"), None, TS(2020, 3, 1)),
        (3, 2, 3, 999, TS(2020, 3, 2), Decimal("2.00"), Decimal("7.25"), TS(2020, 3, 3)),
    ]


def test_sales_ingest_and_totals_survive_a_restart(spark):
    root = new_workspace(spark, "t_stream")
    rows = _sales_rows()
    channels = spark.createDataFrame([(1, "Direct"), (2, "Web"), (3, "web")],
                                     "CHANNEL_ID bigint, CHANNEL_DESC string")
    wh = Warehouse(spark, f"{root}/warehouse", "t_stream")
    for wave, part in enumerate((rows[:3], rows[3:])):
        spark.createDataFrame(part, sales_stream.SOURCE_SCHEMA).write.parquet(f"{root}/landing/wave={wave}")
        q1 = sales_stream.start_fact_ingest(sales_stream.read_landing(spark, f"{root}/landing"),
                                            wh, f"{root}/ckpt_fact")
        q1.awaitTermination()
        q2 = sales_stream.start_channel_totals(sales_stream.read_landing(spark, f"{root}/landing"), channels,
                                               f"{root}/totals", f"{root}/ckpt_totals")
        q2.awaitTermination()
    # A batch that comes again after a stop is known from the ledger, also to a new process.
    wh = Warehouse(spark, wh.root, wh.prefix)
    assert wh.append_batch("fct_sales", wh.table("core", "fct_sales"), f"{root}/ckpt_fact/0", "time_id") is None
    assert wh.fact_mark("fct_sales") == "2020-03-02"
    fact = wh.table("core", "fct_sales").collect()
    assert len(fact) == 5
    assert sum(1 for r in fact if r.time_id is None) == 1
    totals = [tuple(r) for r in sales_stream.read_totals(spark, f"{root}/totals").collect()]
    assert totals == [("Direct", Decimal("20.00")), ("web", Decimal("7.25")), ("Web", Decimal("5.50"))]


def _page(page_id, run_id, seconds, skip, body, status=200):
    return (page_id, run_id, "/carts", TS(2024, 12, 2, 2) + dt.timedelta(seconds=seconds), skip, 100, status,
            json.dumps(body))


def test_cart_lines_wait_for_the_whole_run(spark):
    root = new_workspace(spark, "t_cart_stream")
    line = {"id": 5, "quantity": 1, "price": 2, "total": 2, "discountedTotal": 2}
    # Made-up responses: run 1 has two pages; its second page arrives in the second wave.
    first = [{"id": i, "userId": 1, "products": [line]} for i in range(1, 101)]
    second = [{"id": 101, "userId": 1, "products": [line, line]}]
    waves = [
        [_page(1, 1, 0, 0, {"carts": first, "total": 101}),
         _page(2, 2, 1, 0, {"carts": [], "total": 5})],
        [_page(3, 1, 5, 100, {"message": "busy"}, status=503),
         _page(4, 1, 6, 100, {"carts": second, "total": 101})],
    ]
    counts = []
    for w, rows in enumerate(waves):
        spark.createDataFrame(rows, cart_stream.PAGE_SCHEMA).write.parquet(f"{root}/landing/wave={w}")
        q = cart_stream.start_cart_lines(cart_stream.read_responses(spark, f"{root}/landing"),
                                         f"{root}/state", f"{root}/ckpt")
        q.awaitTermination()
        counts.append(cart_stream.read_cart_lines(spark, f"{root}/state").count())
    assert counts == [0, 102]
