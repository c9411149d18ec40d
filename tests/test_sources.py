import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tessera.functions.dates import stamp_events
from tessera.plans.visits import load_visits
from tessera.sources import files
from tessera.streaming.topics import FolderTopic, stream_table
from tessera.streaming.runner import parquet_sink, run


def test_csv_with_dotted_headers_as_text_and_inferred(spark, scratch):
    path = os.path.join(scratch, "visits.csv")
    with open(path, "w", newline="") as f:
        f.write('"id","day.of.week","num.of.guests","hour","table","dessert"\r\n')
        f.write('1,"Monday",2,"noon",3,TRUE\r\n2,"Tuesday",4,"night",5,FALSE\r\n')
    text = files.scan_csv(spark, path)
    assert dict(text.dtypes) == {c: "string" for c in text.columns}
    typed = files.scan_csv_inferred(spark, path)
    assert dict(typed.dtypes)["num.of.guests"] == "int" and dict(typed.dtypes)["dessert"] == "boolean"
    loaded = load_visits(typed)
    assert [tuple(r) for r in loaded.orderBy("weekday").collect()] == [("Monday", 2, "noon", 3, True), ("Tuesday", 4, "night", 5, False)]


def test_text_lines_and_json_arrays(spark, scratch):
    with open(os.path.join(scratch, "lines.txt"), "w") as f:
        f.write("first line\n\nthird  line\n")
    assert [r.value for r in files.scan_text(spark, os.path.join(scratch, "lines.txt")).collect()] == ["first line", "", "third  line"]
    os.makedirs(os.path.join(scratch, "landed"))
    # Made-up landed poll results: each file holds a JSON array of trip records.
    for i, batch in enumerate([[{"vendorid": "1", "fare_amount": "5"}, {"vendorid": "2"}], [{"vendorid": "3", "extra": "x"}]]):
        with open(os.path.join(scratch, "landed", f"poll-{i}.json"), "w") as f:
            json.dump(batch, f, indent=1)
    rows = files.scan_json_records(spark, os.path.join(scratch, "landed"), "vendorid string, fare_amount string")
    assert sorted((r.vendorid, r.fare_amount) for r in rows.collect()) == [("1", "5"), ("2", None), ("3", None)]


def test_literal_table_overwrite_and_append(spark, scratch):
    models = files.literal_table(spark, [(1, "A", "x"), (2, "B", "y")], "model_id int, car_brand string, car_model string")
    target = os.path.join(scratch, "models")
    assert files.overwrite_parquet(models, target).count() == 2
    assert files.overwrite_parquet(models, target).count() == 2
    assert files.append_parquet(models, target).count() == 4
    by_brand = files.overwrite_parquet(models, os.path.join(scratch, "by_brand"), partition_by=["car_brand"])
    assert sorted(r.car_brand for r in by_brand.collect()) == ["A", "B"]
    assert files.scan_parquet(spark, target, "model_id int").columns == ["model_id"]


def test_topic_publish_read_and_stream_sink(spark, scratch):
    topic = FolderTopic(os.path.join(scratch, "topic"))
    topic.publish(spark.createDataFrame([("a",), ("b",)], "value string"))
    topic.publish(spark.createDataFrame([("c",)], "value string"))
    assert sorted(r.value for r in topic.read(spark).collect()) == ["a", "b", "c"]
    out = os.path.join(scratch, "copy")
    run(parquet_sink(topic.stream(spark, max_files_per_trigger=1), out, os.path.join(scratch, "ckpt")))
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == ["a", "b", "c"]


def test_stream_a_single_file_table(spark, tables_root):
    stream = stream_table(spark, f"{tables_root}/sf0.001", "stop_words", "value string")
    assert stream.isStreaming


def test_stamp_events_with_a_fixed_clock(spark):
    df = spark.createDataFrame([(1039919,), (7,)], "car_id bigint")
    rows = stamp_events(df, "car_id", at="2026-03-02 07:25:23").orderBy("car_id").collect()
    epoch = int(dt.datetime(2026, 3, 2, 7, 25, 23, tzinfo=dt.timezone.utc).timestamp())
    assert [r.event_id for r in rows] == [f"7{epoch}", f"1039919{epoch}"]
    live = stamp_events(df, "car_id").select(F.col("event_id").startswith("7") | F.col("event_id").startswith("1")).collect()
    assert all(r[0] for r in live)
