"""Readers and writers round-trip: header CSV under the declared schema, and split folders."""

from compare import rows_of

from hourglass.plans.exports import column_report, load_exports
from hourglass.sources import read_csv_table, read_table, scan_splits, write_csv, write_table


def test_csv_round_trip_keeps_types_and_text_codes(spark, sf001, scratch_dir):
    ce = read_table(spark, sf001, "chartevents")
    original = ce.collect()
    write_csv(ce, scratch_dir + "/ce", null_value="\\N")
    back = read_csv_table(spark, scratch_dir + "/ce", "chartevents", null_value="\\N", multi_line=True)
    assert back.schema == ce.schema
    assert rows_of([tuple(r) for r in back.collect()], 6) == rows_of([tuple(r) for r in original], 6)


def test_scan_splits_tags_each_folder(spark, sf001, scratch_dir):
    mort = read_table(spark, sf001, "mortality")
    for split in ("train", "test"):
        write_table(mort.where(mort.split == split).drop("split"), f"{scratch_dir}/{split}/mortality.parquet")
    spark.conf.set("spark.sql.caseSensitive", "false")
    frames = scan_splits(spark, {"train": f"{scratch_dir}/train", "test": f"{scratch_dir}/test"}, "mortality")
    got = {r.split: r["count"] for r in frames.groupBy("split").count().collect()}
    want = {r.split: r["count"] for r in mort.where("split in ('train', 'test')").groupBy("split").count().collect()}
    assert got == want


def test_csv_columns_are_found_by_header_name(spark, scratch_dir):
    # A made-up export with upper-case headers in another order, an extra column and a malformed field.
    path = f"{scratch_dir}/ICUSTAYS.csv"
    with open(path, "w") as out:
        out.write("ROW_ID,HADM_ID,INTIME,LOS,ICUSTAY_ID,SUBJECT_ID\n9,20,2130-03-12 02:30:00,1.5,7,3\n10,21,bad,x,8,4\n")
    stays = read_csv_table(spark, path, "icustays").orderBy("icustay_id").collect()
    assert [(r.icustay_id, r.subject_id, r.hadm_id, r.los, str(r.intime), r.outtime) for r in stays] == \
        [(7, 3, 20, 1.5, "2130-03-12 02:30:00", None), (8, 4, 21, None, "None", None)]


def test_load_replaces_tables_and_counts_malformed_fields(spark, scratch_dir):
    # A made-up export: quoted and unquoted empty text, leading zeros, outer white space and an unreadable number.
    with open(f"{scratch_dir}/DIAGNOSES_ICD.csv", "w") as out:
        out.write('LOAD_NO,ICD9_CODE,SEQ_NUM,HADM_ID,SUBJECT_ID,ROW_ID\n1,"0389",1,20,3,7\n2,"",x,20,3,8\n3,,,20,3,9\n4," 5,""a",2,20,3,10\n')
    for _ in range(2):
        report = load_exports(spark, scratch_dir, f"{scratch_dir}/out", ("diagnoses_icd",)).collect()
    loaded = read_table(spark, f"{scratch_dir}/out", "diagnoses_icd").orderBy("row_id").collect()
    assert [(r.icd9_code, r.seq_num) for r in loaded] == [("0389", 1), ("", None), (None, None), (' 5,"a', 2)]
    assert {r.column_name: tuple(r)[2:] for r in report} == {
        "row_id": (4, 4, 4, 0), "subject_id": (4, 4, 1, 0), "hadm_id": (4, 4, 1, 0), "seq_num": (4, 2, 2, 1),
        "icd9_code": (4, 3, 3, 0)}


def test_column_report_counts_one_column_at_a_time(spark, capsys):
    schema = "id long, size double, code string"
    rows = spark.createDataFrame([(1, 0.0, "a"), (1, -0.0, None), (2, float("nan"), "a"), (2, float("nan"), "")], schema)
    report = column_report(rows, "made_up", {"id": 0, "size": 3, "code": 0})
    assert {tuple(r) for r in report.collect()} == {
        ("made_up", "id", 4, 4, 2, 0), ("made_up", "size", 4, 4, 2, 3), ("made_up", "code", 4, 3, 2, 0)}
    report.explain()
    assert "Expand" not in capsys.readouterr().out  # it would repeat each row for every column in one aggregation
    empty = column_report(rows.limit(0), "made_up", {"id": 0, "size": 0, "code": 0}).collect()
    assert {tuple(r)[1:] for r in empty} == {(c, 0, 0, 0, 0) for c in rows.columns}
