"""Declared schemas of the input tables and readers for Parquet and header CSV.

Nothing is inferred: every reader applies the declared schema, so ids keep their type and code
columns (item ids, diagnosis and DRG codes) stay text with their leading zeros.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SCHEMAS: dict[str, str] = {
    "chartevents": (
        "row_id bigint, subject_id bigint, hadm_id bigint, icustay_id bigint, itemid string, "
        "charttime timestamp_ntz, storetime timestamp_ntz, value string, valuenum string, "
        "valueuom string, error int"
    ),
    "admissions": (
        "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, "
        "deathtime timestamp_ntz, admission_type string, admission_location string, "
        "discharge_location string, insurance string, language string, religion string, "
        "marital_status string, ethnicity string, diagnosis string, hospital_expire_flag int, "
        "has_chartevents_data int"
    ),
    "icustays": (
        "icustay_id bigint, subject_id bigint, hadm_id bigint, first_careunit string, "
        "intime timestamp_ntz, outtime timestamp_ntz, los double"
    ),
    "patients": "subject_id bigint, gender string, dob timestamp_ntz, dod timestamp_ntz, expire_flag int",
    "diagnoses_icd": "row_id bigint, subject_id bigint, hadm_id bigint, seq_num int, icd9_code string",
    "drgcodes": (
        "row_id bigint, subject_id bigint, hadm_id bigint, drg_type string, drg_code string, "
        "description string, drg_severity int, drg_mortality int"
    ),
    "labevents": (
        "row_id bigint, subject_id bigint, hadm_id bigint, itemid string, charttime timestamp_ntz, "
        "value string, valuenum double, valueuom string, flag string"
    ),
    "mortality": "subject_id bigint, mortality int, split string",
    "epoch_logits": "epoch int, split string, hadm_id bigint, logit_alive double, logit_dead double",
    "item_concepts": "itemid string, concept string, unit string, source_system string, label string",
    "value_limits": (
        "rule_id int, preset string, concept string, itemid string, lo double, "
        "lo_inclusive boolean, hi double, hi_inclusive boolean"
    ),
    "lab_concepts": "itemid string, concept string, unit string, factor double, label string",
    "gru_weights": "weight_id bigint, layer string, unit int, source string, weight double",
}


# What the CSV parser puts where a field is empty and has no quotes; no export holds this text.
UNQUOTED_EMPTY = "\u0001null\u0001"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv_table(spark: SparkSession, path: str, name: str, timestamp_format: str | None = None,
                   null_value: str = "", multi_line: bool = False, malformed: Observation | None = None) -> DataFrame:
    """Read a header CSV export of a table under its declared schema.

    Columns are found by their header name, whatever its case and place; others are ignored and
    missing ones are null. Malformed fields become null instead of failing the load; numeric text
    that should stay text (``valuenum`` of chartevents, every code column) is declared as string and
    kept exactly, edge white space included. An empty field without quotes is null and a quoted one is
    empty text, unless another ``null_value`` marker is given. Files are read in parts by many tasks;
    set ``multi_line`` for exports with line breaks inside fields, whose files one task each must read.
    ``malformed`` counts the malformed fields of each column while the result is written.
    """
    text = (spark.read.option("header", True).option("inferSchema", False)
            .option("multiLine", multi_line).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", null_value or UNQUOTED_EMPTY).csv(path))
    found = {c.strip().lower(): c for c in text.columns}

    def typed(field: StructField) -> tuple[Column, Column]:
        if field.name.lower() not in found:
            return F.lit(None).cast(field.dataType), F.lit(False)
        raw = text[f"`{found[field.name.lower()]}`"]
        column = raw
        if timestamp_format and field.dataType.typeName().startswith("timestamp"):
            column = F.try_to_timestamp(column, F.lit(timestamp_format))
        column = column.try_cast(field.dataType)
        return column, raw.isNotNull() & column.isNull()

    fields = {f.name: typed(f) for f in StructType.fromDDL(SCHEMAS[name])}
    if malformed is not None:
        text = text.observe(malformed, *[F.count_if(bad).alias(c) for c, (_, bad) in fields.items()])
    return text.select(*[column.alias(c) for c, (column, _) in fields.items()])


def scan_splits(spark: SparkSession, split_dirs: dict[str, str], name: str, fmt: str = "parquet") -> DataFrame:
    """Read the same table from one directory per split and tag each row with its split."""
    frames = []
    for split, directory in split_dirs.items():
        if fmt == "csv":
            frame = read_csv_table(spark, f"{directory.rstrip('/')}/{name}.csv", name)
        else:
            frame = read_table(spark, directory, name)
        frames.append(frame.withColumn("split", F.lit(split)))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


class Tables:
    """Lazy access to the tables of one data folder, each read once under its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, str] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.overrides = dict(overrides or {})

    def of_admissions(self, admissions: DataFrame) -> Tables:
        """The same tables with other admissions, so that jobs see only the stays and values of these."""
        cut = copy(self)
        cut.admissions = admissions
        return cut

    def read(self, name: str) -> DataFrame:
        """Read one table; ``overrides`` may point a table at another Parquet path (a sample, say)."""
        if name in self.overrides:
            return self.spark.read.schema(SCHEMAS[name]).parquet(self.overrides[name])
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def chartevents(self) -> DataFrame:
        return self.read("chartevents")

    @cached_property
    def admissions(self) -> DataFrame:
        return self.read("admissions")

    @cached_property
    def icustays(self) -> DataFrame:
        return self.read("icustays")

    @cached_property
    def patients(self) -> DataFrame:
        return self.read("patients")

    @cached_property
    def diagnoses_icd(self) -> DataFrame:
        return self.read("diagnoses_icd")

    @cached_property
    def drgcodes(self) -> DataFrame:
        return self.read("drgcodes")

    @cached_property
    def labevents(self) -> DataFrame:
        return self.read("labevents")

    @cached_property
    def mortality(self) -> DataFrame:
        return self.read("mortality")

    @cached_property
    def epoch_logits(self) -> DataFrame:
        return self.read("epoch_logits")

    @cached_property
    def item_concepts(self) -> DataFrame:
        return self.read("item_concepts")

    @cached_property
    def value_limits(self) -> DataFrame:
        return self.read("value_limits")

    @cached_property
    def lab_concepts(self) -> DataFrame:
        return self.read("lab_concepts")


class SplitTables(Tables):
    """The tables of one folder per split taken together; each row's ``split`` is the name of its folder."""

    def __init__(self, spark: SparkSession, split_dirs: dict[str, str]):
        super().__init__(spark, "")
        self.split_dirs = split_dirs

    def read(self, name: str) -> DataFrame:
        return scan_splits(self.spark, self.split_dirs, name)
