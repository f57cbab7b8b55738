"""Reference SQL (DuckDB dialect) for the visit job."""

from hourglass.plans.hourly_sql import _with

_CAT = "CASE WHEN starts_with({c}, 'E') THEN left({c}, 4) ELSE left({c}, 3) END"

_VISITS = """
rows AS (
  SELECT 'diagnosis' AS domain, row_id AS source_row_id, subject_id, hadm_id, icd9_code AS code FROM diagnoses_icd
  UNION ALL SELECT 'drug', row_id, subject_id, hadm_id, drg_code FROM drgcodes
  UNION ALL SELECT 'lab', row_id, subject_id, hadm_id, itemid FROM labevents),
split_rows AS (
  SELECT r.domain, r.source_row_id, r.subject_id, r.hadm_id, m.split, r.code
  FROM rows r JOIN mortality m ON m.subject_id = r.subject_id),
norm AS (
  SELECT domain, source_row_id, subject_id, hadm_id, split,
         CASE WHEN domain = 'diagnosis' THEN """ + _CAT.format(c="code") + """ ELSE code END AS code
  FROM split_rows WHERE code IS NOT NULL),
vocab AS (
  SELECT domain, code, CAST(row_number() OVER (ORDER BY
            CASE domain WHEN 'diagnosis' THEN 1 WHEN 'drug' THEN 2 ELSE 3 END, code) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT domain, code FROM norm WHERE split = 'train')),
encoded AS (
  SELECT n.domain, n.source_row_id, n.subject_id, n.split, a.admittime, v.idx
  FROM norm n JOIN vocab v ON v.domain = n.domain AND v.code = n.code
  JOIN admissions a ON a.subject_id = n.subject_id AND a.hadm_id = n.hadm_id),
sets AS (
  SELECT subject_id, admittime, list_sort(list_distinct(list(idx))) AS codes, count(*) AS n_rows
  FROM encoded GROUP BY subject_id, admittime),
sequences AS (
  SELECT s.subject_id, m.split, m.mortality AS label, list(s.codes ORDER BY s.admittime) AS visits
  FROM sets s JOIN mortality m ON m.subject_id = s.subject_id GROUP BY s.subject_id, m.split, m.mortality),
width AS (SELECT max(len(v)) AS w FROM (SELECT unnest(visits) AS v FROM sequences)),
padded AS (
  SELECT subject_id, split, label, CAST(len(visits) AS INTEGER) AS n_visits,
         list_transform(visits, lambda v: list_resize(v, width.w, 0)) AS matrix
  FROM sequences CROSS JOIN width)
"""

ICD9_CATEGORIES_SQL = "SELECT icd9_code, " + _CAT.format(c="icd9_code") + """ AS category, count(*) AS n
FROM diagnoses_icd WHERE icd9_code IS NOT NULL GROUP BY icd9_code"""

SPLIT_CODE_ROWS_SQL = _with(_VISITS) + "SELECT domain, source_row_id, subject_id, hadm_id, split, code FROM split_rows"

VISIT_VOCABULARY_SQL = _with(_VISITS) + "SELECT domain, code, idx FROM vocab"

ENCODED_VISIT_CODES_SQL = _with(_VISITS) + "SELECT domain, source_row_id, subject_id, split, admittime, idx FROM encoded"

VISIT_CODE_SETS_SQL = _with(_VISITS) + "SELECT subject_id, admittime, codes, n_rows FROM sets"

VISIT_SEQUENCES_SQL = _with(_VISITS) + "SELECT subject_id, split, label, visits FROM sequences"

VISIT_SEQUENCE_SHAPES_SQL = _with(_VISITS) + """
SELECT subject_id, CAST(len(visits) AS INTEGER) AS n_visits,
       CAST(list_max(list_transform(visits, lambda v: len(v))) AS INTEGER) AS max_codes,
       CAST(list_sum(list_transform(visits, lambda v: len(v))) AS INTEGER) AS n_codes,
       CAST(list_max(flatten(visits)) AS INTEGER) AS max_id
FROM sequences
"""

PADDED_VISIT_MATRIX_SQL = _with(_VISITS) + "SELECT subject_id, split, label, n_visits, matrix FROM padded"

SPARSE_VISIT_CELLS_SQL = _with(_VISITS).rstrip() + """,
steps AS (SELECT subject_id, generate_subscripts(matrix, 1) - 1 AS step, unnest(matrix) AS r FROM padded),
cells AS (SELECT subject_id, step, generate_subscripts(r, 1) - 1 AS col, unnest(r) AS value FROM steps)
SELECT subject_id, CAST(step AS INTEGER) AS step, CAST(col AS INTEGER) AS col, CAST(value AS INTEGER) AS value
FROM cells WHERE value <> 0
"""

COLLATED_VISIT_BATCHES_SQL = _with(_VISITS).rstrip() + """,
ranked AS (
  SELECT *, row_number() OVER (ORDER BY subject_id) - 1 AS r FROM padded WHERE split = 'train'),
batched AS (SELECT *, CAST(r // 100 AS INTEGER) AS batch, CAST(r % 100 AS INTEGER) AS pos FROM ranked),
longest AS (SELECT batch, max(n_visits) AS l FROM batched GROUP BY batch)
SELECT b.batch, b.pos, b.subject_id, b.n_visits AS length, b.label,
       list_concat(b.matrix, list_transform(range(l.l - b.n_visits),
                   lambda x: list_transform(range(width.w), lambda y: 0))) AS padded
FROM batched b JOIN longest l ON l.batch = b.batch CROSS JOIN width
"""
