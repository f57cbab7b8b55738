"""Job runners store their outputs; rerunning replaces them instead of appending."""

from hourglass.plans import run
from hourglass.sources.sinks import read_tensor_dataset


def test_hourly_dataset_is_stored_with_its_feature_order(spark, sf001, scratch_dir):
    out = scratch_dir + "/hourly"
    run.run_hourly(spark, sf001, out, with_static=True)
    run.run_hourly(spark, sf001, out, with_static=True)
    rows, features = read_tensor_dataset(spark, out)
    width = features.count()
    assert rows.count() == rows.select("hadm_id").distinct().count() > 0
    assert all(len(step) == width for r in rows.collect() for step in r.seq)
    kinds = [r.kind for r in features.orderBy("position").collect()]
    assert kinds[-4:] == ["demographic"] * 4 and kinds.count("history") == 25


def test_visit_job_stores_vocabulary_and_split_partitions(spark, sf001, scratch_dir):
    out = scratch_dir + "/visits"
    run.run_visits(spark, sf001, out)
    seqs = spark.read.parquet(out + "/sequences")
    assert {r.split for r in seqs.select("split").distinct().collect()} <= {"train", "validation", "test"}
    vocab = spark.read.parquet(out + "/vocabulary")
    assert sorted(r.idx for r in vocab.collect()) == list(range(vocab.count()))


def test_quarantine_and_sample_outputs(spark, sf001, scratch_dir):
    run.run_quarantine(spark, sf001, scratch_dir + "/q")
    clean = spark.read.parquet(scratch_dir + "/q/clean")
    bad = spark.read.parquet(scratch_dir + "/q/quarantine")
    assert clean.where("status != 'ok'").count() == 0 and bad.where("status = 'ok'").count() == 0
    run.run_sample(spark, sf001, scratch_dir + "/sample")
    assert spark.read.parquet(scratch_dir + "/sample").count() == spark.read.parquet(sf001 + "/chartevents.parquet").count()
