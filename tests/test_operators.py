"""Worked examples on small rows built here, including the boundaries and nulls the tables rarely hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourglass.functions import age_in_years, hours_since, parse_decimal, truncate_icd9
from hourglass.operators import cleaning, demographics, grid, history, metrics, ranking, scaling, visits
from hourglass.operators.cohort import icu_cohort

T0 = dt.datetime(2150, 1, 1, 0, 0, 0)


def test_hour_offsets_round_half_away_from_zero(spark):
    secs = [-1800, -1799, 1799, 1800, 9000, 170999, 171000, 174599, 174600]
    rows = [(s, T0, T0 + dt.timedelta(seconds=s)) for s in secs]
    df = spark.createDataFrame(rows, "s long, a timestamp_ntz, t timestamp_ntz")
    got = [r[0] for r in df.orderBy("s").select(hours_since("a", "t")).collect()]
    assert got == [-1, 0, 0, 1, 3, 47, 48, 48, 49]


def test_parse_decimal_rejects_malformed_text(spark):
    texts = [" 98.6 ", "70", "1,5", ">100", "12..5", "−1", "NaN", "Infinity", "1e999", "", None, "-2.5e1", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [98.6, 70.0, None, None, None, None, None, None, None, None, None, -25.0, 0.5]


def test_icu_cohort_counts_qualifying_stays(spark):
    stays = spark.createDataFrame([(100, 1.0), (100, 2.5), (101, 0.99), (102, None), (103, 1.5)], "hadm_id long, los double")
    got = {r.hadm_id: r.n_stays for r in icu_cohort(stays).collect()}
    assert got == {100: 2, 103: 1}


def _rules(spark):
    # A made-up rule table in the shape of value_limits.
    rows = [
        ("intended", "TEMP", "678", 70.0, False, 120.0, False),
        ("intended", "TEMP", "676", 10.0, True, 50.0, True),
        ("intended", "Albumin", None, None, False, 10.0, True),
        ("intended", "RR", None, None, False, 70.0, False),
        ("intended", "Glucose", None, 0.0, False, 10000.0, True),
        ("intended", "HEART_RATE", None, 0.0, False, 300.0, False),
        ("intended", "Hb", None, None, False, 50.0, True),
        ("effective", "Albumin", None, None, False, 10.0, True),
        ("effective", "RR", None, None, False, 70.0, False),
        ("effective", "Glucose", None, 0.0, False, 10000.0, True),
    ]
    return spark.createDataFrame(rows, "preset string, concept string, itemid string, lo double, lo_inclusive boolean, "
                                       "hi double, hi_inclusive boolean")


def test_plausibility_presets_and_unit_conversion(spark):
    obs = [(1, "678", "TEMP", "degF", "98.6"), (2, "678", "TEMP", "degF", "70"), (3, "676", "TEMP", "degC", "50"),
           (4, "1521", "Albumin", None, "10"), (5, "1521", "Albumin", None, "10.1"), (6, "618", "RR", None, "70"),
           (7, "1529", "Glucose", None, "0"), (8, "211", "HEART_RATE", None, "0"), (9, "814", "Hb", None, "51"),
           (10, "1673", "pH", None, "-1"), (11, "211", "HEART_RATE", None, None), (12, "211", "HEART_RATE", None, "abc"),
           (13, "211", "HEART_RATE", None, "NaN")]
    df = spark.createDataFrame(obs, "row_id long, itemid string, concept string, unit string, valuenum string") \
        .withColumn("hadm_id", F.lit(1)).withColumn("hour", F.lit(0))
    rules = _rules(spark)
    intended = {r.row_id: round(r.value, 6) for r in cleaning.plausible_values(df, rules, "intended").collect()}
    effective = {r.row_id: r.value for r in cleaning.plausible_values(df, rules, "effective").collect()}
    assert intended == {1: 37.0, 3: 50.0, 4: 10.0, 10: -1.0}
    assert effective == {1: 98.6, 2: 70.0, 3: 50.0, 4: 10.0, 8: 0.0, 9: 51.0, 10: -1.0}
    status = {r.row_id: r.status for r in cleaning.quarantine_status(df, rules).collect()}
    assert status[11] == status[12] == status[13] == "unparseable" and status[2] == "implausible" and status[1] == "ok"


def test_quantile_and_max_scaling(spark):
    rows = [("A", float(v)) for v in range(1, 21)] + [("C", 7.0), ("C", 7.0)] + [("N", -2.0), ("N", 0.0)]
    df = spark.createDataFrame(rows, "concept string, value double")
    q = {r.concept: (r.n, r.q05, r.q95) for r in scaling.fit_quantiles(df).collect()}
    assert q["A"] == (20, 1.0, 19.0) and q["C"] == (2, 7.0, 7.0)
    scaled = scaling.apply_quantile_scaling(df, scaling.fit_quantiles(df))
    a = {r.value: round(r.scaled, 6) for r in scaled.where("concept = 'A'").collect()}
    assert a[1.0] == 0.0 and a[10.0] == 0.5 and a[20.0] == 1.055556
    assert {r.scaled for r in scaled.where("concept = 'C'").collect()} == {7.0}
    mx = scaling.apply_max_scaling(df, scaling.fit_max(df))
    assert {r.value: r.scaled for r in mx.where("concept = 'A'").collect()}[10.0] == 0.5
    assert {r.scaled for r in mx.where("concept = 'N'").collect()} == {0.0}


def test_approximate_quantiles_are_data_values_near_the_exact_rank(spark):
    df = spark.range(0, 5000).select(F.lit("A").alias("concept"), ((F.col("id") * 7919) % 5000).cast("double").alias("value"))
    row = scaling.fit_quantiles_approx(df).first()
    assert row.n == 5000 and abs(row.q05 - 249) <= 5 and abs(row.q95 - 4749) <= 5


def test_gap_filling_imputation_and_boundary_hour(spark):
    means_rows = [(1, "A", 1, 3.0), (1, "A", 3, 7.0), (1, "B", 2, 5.0), (2, "A", 0, 1.0)]
    means = spark.createDataFrame(means_rows, "hadm_id long, concept string, hour int, mean_value double")
    filled = grid.filled_series(means, hours=4)
    got = {(r.hadm_id, r.concept): list(r.filled) for r in filled.collect()}
    assert got[(1, "A")] == [3.0, 3.0, 3.0, 7.0] and got[(1, "B")] == [5.0] * 4 and got[(2, "A")] == [1.0] * 4
    ids = spark.createDataFrame([(1,), (2,), (3,)], "hadm_id long")
    tensor = {r.hadm_id: [list(s) for s in r.seq] for r in
              grid.impute_tensor(ids, filled, [("A", 2.5), ("B", 5.0)], hours=4).collect()}
    assert tensor[1] == [[3, 5], [3, 5], [3, 5], [7, 5]]
    assert tensor[2] == [[1, 5]] * 4
    assert tensor[3] == [[2.5, 5]] * 4


def test_prior_history_uses_strictly_earlier_admissions(spark):
    adm = spark.createDataFrame([
        (10, 1, dt.datetime(2150, 1, 1)), (11, 1, dt.datetime(2150, 2, 1)), (12, 1, dt.datetime(2150, 2, 1)),
        (13, 1, dt.datetime(2150, 3, 1)), (20, 2, dt.datetime(2150, 1, 1))],
        "hadm_id long, subject_id long, admittime timestamp_ntz")
    dx = spark.createDataFrame([(1, 10, "4019"), (2, 11, "4280"), (3, 20, "V3000"), (4, 13, None)],
                               "row_id long, hadm_id long, icd9_code string")
    flags = {r.hadm_id: list(r.flags) for r in history.history_flags(adm, dx, ["4019", "4280"]).collect()}
    assert flags == {10: [0, 0], 11: [1, 0], 12: [1, 0], 13: [1, 1], 20: [0, 0]}
    prior = {r.hadm_id: (r.n_prior_admissions, list(r.codes)) for r in history.prior_history_codes(adm, dx).collect()}
    assert prior[12] == (1, ["4019"]) and prior[13] == (3, ["4019", "4280"]) and prior[20] == (0, [])


def test_icd9_truncation(spark):
    df = spark.createDataFrame([("0389",), ("E8790",), ("V3000",), ("486",), ("E1",)], "c string")
    assert [r[0] for r in df.select(truncate_icd9("c")).collect()] == ["038", "E879", "V30", "486", "E1"]


def test_vocabulary_and_visit_sequences(spark):
    rows = [("diagnosis", 1, 1, 100, "train", c) for c in ["0389", "4019", "4011", "E8790", "V3000"]]
    rows += [("drug", 2, 1, 100, "train", "101"), ("drug", 3, 1, 100, "train", "202"), ("lab", 4, 1, 100, "train", "101")]
    test_rows = [("diagnosis", 10, 2, 200, "test", "E8790"), ("lab", 11, 2, 200, "test", "101"),
                 ("diagnosis", 12, 2, 201, "test", "4019"), ("diagnosis", 13, 2, 201, "test", "4011"),
                 ("diagnosis", 14, 2, 202, "test", "9999"), ("diagnosis", 15, 2, 203, "test", "4010")]
    code_rows = spark.createDataFrame(rows + test_rows, "domain string, source_row_id long, subject_id long, "
                                                        "hadm_id long, split string, code string")
    vocab = visits.fit_vocabulary(code_rows)
    got = {(r.domain, r.code): r.idx for r in vocab.collect()}
    assert got == {("diagnosis", "038"): 0, ("diagnosis", "401"): 1, ("diagnosis", "E879"): 2, ("diagnosis", "V30"): 3,
                   ("drug", "101"): 4, ("drug", "202"): 5, ("lab", "101"): 6}
    adm = spark.createDataFrame([(1, 100, T0)] + [(2, 200 + i, T0 + dt.timedelta(days=i)) for i in range(4)],
                                "subject_id long, hadm_id long, admittime timestamp_ntz")
    mort = spark.createDataFrame([(1, 0, "train"), (2, 1, "test")], "subject_id long, mortality int, split string")
    seqs = visits.visit_sequences(visits.encode_visit_codes(code_rows, vocab, adm), mort)
    assert [list(v) for v in seqs.where("subject_id = 2").first().visits] == [[2, 6], [1], [1]]
    padded = visits.pad_visits(seqs.where("subject_id = 2"), 3)
    assert [list(v) for v in padded.first().matrix] == [[2, 6, 0], [1, 0, 0], [1, 0, 0]]
    cells = sorted((r.step, r.col, r.value) for r in visits.sparse_cells(seqs.where("subject_id = 2")).collect())
    assert cells == [(0, 0, 2), (0, 1, 6), (1, 0, 1), (2, 0, 1)]
    back = visits.densify_cells(visits.sparse_cells(seqs.where("subject_id = 2")), padded, 3).first()
    assert [list(v) for v in back.matrix] == [list(v) for v in padded.first().matrix]


@pytest.mark.parametrize("ages,splits,buckets", [
    (list(range(1, 11)), [2, 4, 6, 8], [0, 1, 1, 2, 2, 3, 3, 4, 4, 4]),
    ([0, 0, 0, 0, 0, 0, 1, 2, 3, 4], [0, 0, 0, 2], [1, 1, 1, 1, 1, 1, 1, 2, 2, 2]),
])
def test_age_buckets(spark, ages, splits, buckets):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "hadm_id long, age int")
    got_splits = demographics.age_split_points(df)
    assert got_splits == splits
    out = demographics.assign_age_buckets(df, got_splits).orderBy("hadm_id").collect()
    assert [r.bucket for r in out] == buckets
    assert out[0].age_bucket == demographics.AGE_BUCKET_NAMES[buckets[0]]


def test_age_in_nearest_years(spark):
    rows = [(dt.datetime(2100, 1, 1), dt.datetime(2150, 6, 1)), (dt.datetime(2100, 1, 1), dt.datetime(2150, 8, 1))]
    df = spark.createDataFrame(rows, "b timestamp_ntz, a timestamp_ntz")
    assert [r[0] for r in df.select(age_in_years("b", "a")).collect()] == [50, 51]


def test_exact_split_sizes_and_determinism(spark):
    ids = spark.createDataFrame([(i,) for i in range(7)], "hadm_id long")
    parts = ranking.exact_split(ids, ratios=(0.6, 0.2, 0.2))
    sizes = {r.part: r["count"] for r in parts.groupBy("part").count().collect()}
    assert sizes == {"train": 4, "validation": 1, "test": 2}
    two = ranking.exact_split(ids, ratios=(0.8, 0.2), names=("train", "test"))
    assert {r.part: r["count"] for r in two.groupBy("part").count().collect()} == {"train": 5, "test": 2}
    again = ranking.exact_split(ids.repartition(3), ratios=(0.6, 0.2, 0.2))
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, again.collect()))


def test_batches_cover_every_id_once(spark):
    ids = spark.range(0, 1234).withColumnRenamed("id", "hadm_id")
    b = ranking.shuffled_batches(ids, batch_size=100, seed=3)
    sizes = sorted(r["count"] for r in b.groupBy("batch").count().collect())
    assert sizes == [34] + [100] * 12
    assert b.select("batch", "pos").distinct().count() == 1234
    small = ranking.shuffled_batches(spark.range(7).withColumnRenamed("id", "hadm_id"), batch_size=3)
    assert sorted(r["count"] for r in small.groupBy("batch").count().collect()) == [1, 3, 3]


def test_global_rank_is_exact_across_buckets(spark):
    df = spark.range(0, 3000).select(((F.col("id") * 37) % 1000).alias("k"), F.col("id"))
    ranked = ranking.global_rank(df, ["k", "id"], n_parts=16).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(3000))
    keys = [(r.k, r.id) for r in ranked]
    assert keys == sorted(keys)


def _preds(spark):
    labels = [1, 1, 1, 0, 0, 0, 0, 0]
    scores = [.9, .8, .3, .1, .2, .3, .6, .7]
    rows = [(1, "validation", i, lab, s, 1 if s > 0.5 else 0, 0.0, 0.0) for i, (lab, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "epoch int, split string, hadm_id long, label int, score double, "
                                       "prediction int, logit_alive double, logit_dead double")


def test_classification_metrics(spark):
    p = _preds(spark)
    keys = ["epoch", "split"]
    assert metrics.accuracy(p, keys).first().accuracy == 62.5
    prf = metrics.precision_recall_f1(p, keys).first()
    assert (prf.precision, prf.recall, round(prf.f1, 6)) == (0.75, 0.6, 0.666667)
    aucs = metrics.roc_auc_both(p, keys).first()
    assert round(aucs.auc_score, 6) == 0.833333 and round(aucs.auc_pred, 6) == 0.633333
    assert round(metrics.cross_entropy(p, keys).first().loss, 6) == 0.693147
    cm = {(r.true_class, r.pred_class): r.n for r in metrics.confusion_matrix(p, keys).collect()}
    assert cm == {("Alive", "Alive"): 3, ("Alive", "Dead"): 2, ("Dead", "Alive"): 1, ("Dead", "Dead"): 2}
    approx = metrics.roc_auc_approx(p, keys).first()
    assert approx.n == 8 and abs(approx.auc - 0.833333) < 0.005
    curve = metrics.roc_curve(p, keys).collect()
    assert max((r.fpr, r.tpr) for r in curve) == (1.0, 1.0) and len(curve) == 8


def test_weighted_mean_and_best_round(spark):
    df = spark.createDataFrame([("a", 1.0, 3), ("a", 5.0, 1)], "g string, v double, n long")
    assert metrics.weighted_mean(df, ["g"], "v", "n").first().v == 2.0
    aucs = spark.createDataFrame([(1, 0.6), (2, 0.7), (3, 0.7)], "epoch int, auc_pred double")
    assert metrics.select_best(aucs).first().epoch == 2
    none = spark.createDataFrame([(1, 0.0)], "epoch int, auc_pred double")
    assert metrics.select_best(none).count() == 0


@pytest.mark.parametrize("n_buckets", [8, 16, 1000])
def test_edges_below_counts_smaller_edges(spark, n_buckets):
    df = spark.createDataFrame([(x,) for x in [.05, .1, .25, .3, .6, .7, .8, .9, 1.5]], "x double")
    edges = F.array(*[F.lit(v) for v in [.1, .2, .3, .6, .7, .8, .9]])
    got = [r[0] for r in df.select(ranking.edges_below(edges, F.col("x"), n_buckets)).collect()]
    assert got == [0, 0, 2, 2, 3, 4, 5, 6, 7]


@pytest.mark.parametrize("n_parts", [1, 50])
def test_running_sums_and_ranks_keep_null_groups_at_any_partitioning(spark, n_parts):
    groups = [None, 0, 1, 1, 1, 1]  # one group holds most rows
    rows = [(groups[i % 6], (i * 7919) % 2000, i % 5) for i in range(2000)]
    df = spark.createDataFrame(rows, "g int, k long, w long")
    sums = {(r.g, r.k): r.cum_w for r in ranking.prefix_sums(df, "k", ["w"], ["g"], inclusive=True, n_parts=n_parts).collect()}
    ranks = {(r.g, r.k): r["rank"] for r in ranking.global_rank(df, ["k"], ["g"], n_parts=n_parts).collect()}
    want_sums, want_ranks = {}, {}
    for g in (None, 0, 1):
        total = 0
        for i, (_, k, w) in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: r[1])):
            total += w
            want_sums[g, k], want_ranks[g, k] = total, i
    assert sums == want_sums and ranks == want_ranks


def test_floor_binning_counts_whole_hours(spark):
    from hourglass.functions.scalars import hours_floor
    secs = [-1, 0, 1799, 1800, 3599, 3600]
    rows = [(s, T0, T0 + dt.timedelta(seconds=s)) for s in secs]
    df = spark.createDataFrame(rows, "s long, a timestamp_ntz, t timestamp_ntz")
    assert [r[0] for r in df.orderBy("s").select(hours_floor("a", "t")).collect()] == [-1, 0, 0, 0, 0, 1]
