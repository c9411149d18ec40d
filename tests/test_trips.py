import json

import pytest

from tessera.plans import trips, trips_sql
from tessera.streaming import trips as trip_streams
from tessera.streaming.runner import for_each_batch, run
from tessera.streaming.topics import stream_table
from tests.support import assert_matches_sql, duckdb_rows, rows_of

MESSAGES = "msg_offset bigint, arrived_at timestamp, value string"


def _trip(**fields):
    """A made-up trip message for the tests; keyword arguments replace fields (``...`` drops one)."""
    base = {f: "1" for f in trips.TRIP_FIELDS}
    base.update(lpep_pickup_datetime="2026-03-05T14:02:11.000", trip_distance="2.5", fare_amount="10", tip_amount="1",
                passenger_count="1", vendorid="2", payment_type="2")
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def _messages(spark, values):
    import datetime as dt

    return spark.createDataFrame([(i, dt.datetime(2026, 3, 5), v) for i, v in enumerate(values)], MESSAGES)


def test_clean_trips_bounds(spark):
    values = [
        _trip(passenger_count="0"), _trip(passenger_count="7"), _trip(passenger_count="8"),
        _trip(tip_amount="-0.5"), _trip(tip_amount="0"), _trip(tip_amount="30"),
        _trip(fare_amount="0.99"), _trip(fare_amount="1"), _trip(fare_amount="150"),
        _trip(trip_distance="0"), _trip(trip_distance="99.99"), _trip(trip_distance="100"),
        _trip(fare_amount=None), _trip(fare_amount=...), '{"vendorid": "2", "passenger_count": ', _trip(vendorid=None),
        _trip(lpep_pickup_datetime="garbage"),
    ]
    out = trips.clean_trips(_messages(spark, values)).collect()
    kept = [(r.passenger_count, r.tip_amount, r.trip_distance) for r in out]
    assert len(out) == 6  # 7 passengers, tip 0, fare 1, distance 99.99, null vendor, unreadable time
    assert ("7", "1", 2.5) in kept and ("1", "0", 2.5) in kept and ("1", "1", 99.99) in kept
    by_vendor = {r.vendorid for r in out}
    assert None in by_vendor
    first = next(r for r in out if r.passenger_count == "7")
    assert (first.hourd, first.minuted, first.secondd, first.dayofweek, first.week_day_full) == (14, 2, 11, 5, "Thursday")
    unreadable = [r for r in out if r.hourd is None]
    assert len(unreadable) == 1 and unreadable[0].week_day_full is None


def test_documents_keep_repeats_and_nulls(spark):
    values = [_trip(), _trip(), '{"vendorid": null, "Payment_Type": " 2"}', "not json"]
    docs = trips.trip_documents(_messages(spark, values)).collect()
    assert len(docs) == 4
    assert docs[2].doc == {"vendorid": None, "Payment_Type": " 2"}
    assert docs[3].doc is None and docs[3].raw == "not json"


def test_term_filter_against_brute_force(spark, tables_root):
    path = f"{tables_root}/odd"
    docs = trips.trip_documents(spark.read.parquet(f"{path}/trip_messages.parquet"))
    got = [r.msg_offset for r in trips.term_filter(docs, {"passenger_count": "1", "payment_type": "2"}).collect()]
    rows = spark.read.parquet(f"{path}/trip_messages.parquet").collect()
    expected = []
    for r in rows:
        try:
            d = json.loads(r.value)
        except ValueError:
            continue
        if isinstance(d, dict) and d.get("passenger_count") == "1" and d.get("payment_type") == "2":
            expected.append(r.msg_offset)
    assert got == sorted(expected)[:10]
    assert len(got) == 10


def test_buckets_break_ties_by_key(spark):
    values = [json.dumps({"vendorid": v}) for v in ["b", "a", "c", "c", "a", "b", None]] + ["{}"]
    docs = trips.trip_documents(_messages(spark, values))
    got = [(r.key, r.doc_count) for r in trips.terms_buckets(docs, "vendorid", size=2).collect()]
    assert got == [("a", 2), ("b", 2)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", ["clean_trips", "trip_vendor_buckets", "fare_by_payment_type"])
def test_trip_jobs_match_reference_sql(spark, tables_root, folder, name):
    path = f"{tables_root}/{folder}"
    assert_matches_sql(getattr(trips, f"{name}_job")(spark, path), getattr(trips_sql, name.upper() + "_SQL"), path)


def test_partitioned_sink_round_trip_and_restart(spark, tables_root, scratch):
    path = f"{tables_root}/odd"
    first = trip_streams.trips_to_partitions_job(spark, path, out=f"{scratch}/p")
    expected = rows_of(trips.clean_trips_job(spark, path).collect())
    assert rows_of(first.collect()) == expected
    again = trip_streams.trips_to_partitions_job(spark, path, out=f"{scratch}/p")  # same checkpoint: nothing new
    assert rows_of(again.collect()) == expected
    import os

    assert any(d.startswith("vendorid=") for d in os.listdir(f"{scratch}/p/data"))


def test_document_stream_equals_batch(spark, tables_root, scratch):
    path = f"{tables_root}/odd"
    streamed = trip_streams.ingest_trip_documents_job(spark, path, out=f"{scratch}/d")
    assert rows_of(streamed.collect()) == rows_of(trips.trip_documents_job(spark, path).collect())


def test_micro_batch_writer_resumes_from_saved_offsets(spark, tables_root, scratch):
    # The database sink hands each micro-batch to a writer; here the writer appends to Parquet.
    path = f"{tables_root}/odd"
    target = f"{scratch}/table"

    def write_batch(batch, batch_id):
        batch.write.mode("append").parquet(target)

    for _ in range(2):
        cleaned = trips.clean_trips(stream_table(spark, path, "trip_messages", MESSAGES))
        run(for_each_batch(cleaned, write_batch, f"{scratch}/ckpt"))
    assert rows_of(spark.read.parquet(target).collect()) == rows_of(trips.clean_trips_job(spark, path).collect())


def test_folder_names_keep_null_empty_and_marked_ids(spark, scratch):
    ids = [None, "", "~", "~~x", "1", "a/b=c"]
    df = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "vendorid string, n int")
    df.withColumn("vendorid", trip_streams.folder_name(df.vendorid)).write.partitionBy("vendorid").parquet(f"{scratch}/t")
    back = spark.read.schema("n int, vendorid string").parquet(f"{scratch}/t")
    got = back.select("n", trip_streams.folder_text(back.vendorid).alias("v")).collect()
    assert {r.n: r.v for r in got} == dict(enumerate(ids))


def test_clean_trip_stream_resumes_and_equals_batch(spark, tables_root, scratch):
    folder = f"{tables_root}/sf0.001"
    for _ in range(2):  # the second call finds nothing new
        got = trip_streams.clean_trips_job(spark, folder, out=scratch)
    assert rows_of(got.collect()) == rows_of(trips.clean_trips_job(spark, folder).collect())


def test_rejected_trips_name_the_failed_fields(spark):
    values = [
        _trip(), _trip(passenger_count="8"), _trip(tip_amount=None, trip_distance=...), _trip(fare_amount="nan"),
        "not json", None, _trip()[:-20], _trip(lpep_pickup_datetime="garbage"),
    ]
    out = {r.msg_offset: (r.value, r.failed_fields) for r in trips.rejected_trips(_messages(spark, values)).collect()}
    every = ["passenger_count", "tip_amount", "fare_amount", "trip_distance"]
    failed = {1: every[:1], 2: ["tip_amount", "trip_distance"], 3: ["fare_amount"], 4: every, 5: every, 6: every}
    assert out == {i: (values[i], fields) for i, fields in failed.items()}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_each_trip_is_kept_or_rejected(spark, tables_root, folder):
    path = f"{tables_root}/{folder}"
    rejected = assert_matches_sql(trips.rejected_trips_job(spark, path), trips_sql.REJECTED_TRIPS_SQL, path)
    demand = trips.trip_demand_by_hour_job(spark, path)
    assert_matches_sql(demand, trips_sql.TRIP_DEMAND_BY_HOUR_SQL, path)
    kept = sum(r.num_of_trips for r in demand.collect())
    assert kept + len(rejected) == trips.messages_of(spark, path).count()


def test_only_trips_after_the_start_are_watched(spark, tables_root, capfd):
    path = f"{tables_root}/sf0.01"
    assert_matches_sql(trip_streams.watch_new_trips_job(spark, path), trips_sql.NEW_TRIPS_SQL, path)
    assert "vendorid" in capfd.readouterr().out  # printed for the one who watches


def test_each_trip_is_stored_once_across_triggers(spark, tables_root, scratch):
    path = f"{tables_root}/sf0.01"
    table = spark.read.parquet(f"{path}/trip_messages.parquet")
    for _ in range(2):  # every message is sent again after a restart
        table.write.mode("append").parquet(f"{scratch}/topic")
        messages = spark.readStream.schema(trip_streams.MESSAGE_SCHEMA).parquet(f"{scratch}/topic")
        trip_streams.unique_trips(messages, f"{scratch}/trips", f"{scratch}/ckpt")
        assert rows_of(spark.read.parquet(f"{scratch}/trips").collect()) == duckdb_rows(trips_sql.UNIQUE_TRIPS_SQL, path)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pickup_hotspots(spark, tables_root, folder):
    path = f"{tables_root}/{folder}"
    assert_matches_sql(trips.pickup_hotspots_job(spark, path), trips_sql.PICKUP_HOTSPOTS_SQL, path)
