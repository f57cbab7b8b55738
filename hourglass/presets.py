"""The clinical preset: item-id-to-concept dictionary and plausibility rules for intensive-care chart exports.

Jobs read these as tables (``item_concepts`` and ``value_limits``); this module builds those tables
for deployments that only have the raw event exports. Values are stated as they must be, as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Concept name -> chart item ids (exact text), in dictionary order. Id 442 is listed under SBP twice
# in the source dictionary; it appears once here and maps to SBP.
CONCEPT_ITEMS: dict[str, list[str]] = {
    "HEART_RATE": ["211", "220045"],
    "SBP": ["6", "51", "6701", "225309", "220050", "442", "224167", "227243", "455", "480", "482", "484", "220179"],
    "DBP_Line": ["8508", "8505"],
    "DBP": ["8440", "227242", "224643", "8441", "8364", "8555", "8368", "225310", "220051", "220180"],
    "MBP": ["456", "224322", "224", "443", "6702", "52", "225312", "220052", "220181"],
    "TEMP": ["676", "223762", "678", "223761"],
    "RR": ["7884", "618", "220210", "619", "224688", "614", "224689", "615", "224690"],
    "SPO2": ["646", "220277", "223769", "223770"],
    "Albumin": ["3066", "1521", "46564", "227456", "45403", "42832", "44203", "772", "3727", "30181", "44952",
                "220574", "226981", "226982", "30008", "220864", "30009", "220862", "220861", "220863"],
    "BUN": ["227000", "227001", "1162", "5876", "225624", "781", "3737", "8220"],
    "INR": ["1530", "227467"],
    "Platelets": ["828", "225170", "30006", "30105"],
    "Lactate": ["818", "1531", "225668"],
    "Ca": ["44441", "44855", "1522", "227525"],
    "Creatinine": ["1525", "220615", "791", "3750", "227005", "226752"],
    "pH": ["6003", "1673"],
    "PCO2": ["3784", "778", "220235", "3774", "226062", "227036"],
    "HCO3": ["812", "46362", "44166", "227443", "226759", "225165"],
    "Glucose": ["1529", "807", "1455", "2338", "225664", "1812", "811", "227015", "3816", "228388", "226537",
                "227976", "227977", "227978", "227979", "3744", "3745", "3447", "220621"],
    "Na": ["1536", "837", "3803", "227052", "228389", "228390", "220645", "226534"],
    "K": ["1535", "41956", "44711", "226772", "829", "3792", "227464", "226535", "220640"],
    "AG": ["3732", "227073"],
    "BANDS": ["3734", "795", "3738", "225638"],
    "WBC": ["3834", "1127", "861", "4200", "1542", "220546"],
    "PTT": ["825", "3796", "1533", "227466", "220562"],
    "PT": ["1286", "824", "227465", "220560"],
    "Hb": ["814", "220228", "1165", "3759"],
    "Ht": ["813", "3761", "226540", "220545"],
    "Cl": ["228385", "228386", "220602", "226536", "1523", "3747", "788"],
    "Bilirubin": ["4948", "225651", "225690"],
}

# Temperature ids recorded in Fahrenheit; values are converted to Celsius after the limits apply.
FAHRENHEIT_ITEMS = ["678", "223761"]

# Plausibility rules: (concept, item id or None for all ids, lo, lo inclusive, hi, hi inclusive).
# "effective": the limits the original hourly job applied.
EFFECTIVE_RULES = [
    ("Albumin", None, None, False, 10.0, True),
    ("AG", None, None, False, 10000.0, True),
    ("Cl", None, None, False, 10000.0, True),
    ("Platelets", None, None, False, 10000.0, True),
    ("Glucose", None, 0.0, False, 10000.0, True),
    ("Creatinine", None, None, False, 150.0, True),
    ("PTT", None, None, False, 150.0, True),
    ("PT", None, None, False, 150.0, True),
    ("Ht", None, None, False, 100.0, True),
    ("K", None, None, False, 30.0, True),
    ("INR", None, None, False, 50.0, True),
    ("Lactate", None, None, False, 50.0, True),
    ("Na", None, None, False, 200.0, True),
    ("BUN", None, None, False, 300.0, True),
    ("WBC", None, None, False, 1000.0, True),
    ("DBP_Line", None, 0.0, False, None, False),
    ("RR", None, None, False, 70.0, False),
]

# "intended": the effective limits plus the checks the original job meant to apply.
INTENDED_RULES = EFFECTIVE_RULES + [
    ("TEMP", "678", 70.0, False, 120.0, False),
    ("TEMP", "223761", 70.0, False, 120.0, False),
    ("TEMP", "676", 10.0, True, 50.0, True),
    ("TEMP", "223762", 10.0, True, 50.0, True),
    ("BANDS", None, 0.0, True, 100.0, True),
    ("HEART_RATE", None, 0.0, False, 300.0, False),
    ("DBP", None, 0.0, False, 300.0, False),
    ("MBP", None, 0.0, False, 300.0, False),
    ("SBP", None, 0.0, False, 400.0, False),
    ("SPO2", None, 0.0, False, 100.0, True),
    ("HCO3", None, None, False, 10000.0, True),
    ("Hb", None, None, False, 50.0, True),
    ("SBP_Line", None, 0.0, False, None, False),
    ("SBP_Limb", None, 0.0, False, None, False),
    ("DBP_Limb", None, 0.0, False, None, False),
    ("MBP_Line", None, 0.0, False, None, False),
    ("MBP_Limb", None, 0.0, False, None, False),
]


def item_concepts_frame(spark: SparkSession) -> DataFrame:
    """The preset dictionary in the shape of the ``item_concepts`` table."""
    rows = [(item, concept, ("degF" if item in FAHRENHEIT_ITEMS else ("degC" if concept == "TEMP" else None)),
             None, f"{concept} ({item})")
            for concept, items in CONCEPT_ITEMS.items() for item in items]
    return spark.createDataFrame(rows, "itemid string, concept string, unit string, source_system string, label string")


def value_limits_frame(spark: SparkSession) -> DataFrame:
    """Both rule presets in the shape of the ``value_limits`` table."""
    rows = []
    for preset, rules in (("effective", EFFECTIVE_RULES), ("intended", INTENDED_RULES)):
        for concept, item, lo, lo_inc, hi, hi_inc in rules:
            rows.append((len(rows) + 1, preset, concept, item, lo, lo_inc, hi, hi_inc))
    return spark.createDataFrame(rows, "rule_id int, preset string, concept string, itemid string, lo double, "
                                       "lo_inclusive boolean, hi double, hi_inclusive boolean")
