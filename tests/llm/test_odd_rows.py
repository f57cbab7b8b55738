"""Every corpus job on empty tables and on tables of odd rows made up for the tests."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from hourglass.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
SCHEMAS = {
    "documents": DOCUMENTS, "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string", "embeddings": "vec_id long, embedding array<float>, label int",
}
# Names that the jobs use for columns of their own.
CLASHING = ["size", "score", "copies", "component_id", "fp", "key", "hits", "mark", "row", "_row", "_d", "_m", "_spans", "_repeats", "rules", "witness", "n"]
PER_DOCUMENT = [
    queries.source_mix, queries.simhash_groups, queries.repeated_spans, queries.section_token_counts, queries.language_model_scores,
    queries.quality_scores, queries.toxicity_scores, queries.infilled_documents, queries.manifest_proofs, queries.personal_data_spans,
]


def made_up(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "ko", "mi", "lu", "te"]) for _ in range(rng.randint(2, 4))) for _ in range(n))


def odd_documents() -> list[tuple]:
    texts = [made_up(i, 60) for i in range(12)] + [None, "", " \n\t\n", "x", "\x00� é \U0001f600", made_up(50, 20_000), "z" * 200_000]
    rows = [(i, t, "en" if i % 2 else None, "web" if i % 3 else None, None if t is None else len(t)) for i, t in enumerate(texts)]
    return rows + rows[:2] * 2 + rows[12:14] + [(None, made_up(70, 60), None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def odd_tables(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("odd"))
    tables = {
        "documents": odd_documents(),
        "labels": [(i, i % 2, i % 2) for i in range(12)] + [(1, 1, 1), (2, None, None), (None, 1, 1), (999, 0, 0)],
        "benchmark": [(1, " ".join(made_up(3, 60).split()[5:45])), (1, " ".join(made_up(3, 60).split()[5:45])), (2, None), (3, ""), (None, "x")],
        "pages": [(1, "http://a.org/x", None), (1, "http://a.org/x", None), (2, None, None), (3, "", None), (4, "://", None),
                  (None, "https://b.net/" + "q" * 100_000, None), (5, "http://c.com/de/1?x=1#y", None)],
        "embeddings": [(1, [1.0, 0.0], 0), (1, [1.0, 0.0], 0), (2, [1.0, 0.01], None), (3, None, 0), (4, [], 0), (5, [0.0, 0.0], 0),
                       (6, [float("nan"), 1.0], 0), (7, [None, 1.0], 0), (8, [1.0], 0), (None, [1.0, 0.0], 0)],
    }
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name]).repartition(3)
        for column in CLASHING if name == "documents" else []:
            df = df.selectExpr("*", f"'own' AS {column}")
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [*PER_DOCUMENT, queries.benchmark_leaks, queries.url_verdicts, queries.vector_groups], ids=lambda j: j.__name__)
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).collect() == []


def test_pipeline_of_empty_tables_gives_no_rows(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).collect() == []


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda j: j.__name__)
def test_odd_documents_keep_their_rows(spark, odd_tables, job):
    rows = job(spark, odd_tables).collect()
    wanted = sorted(-1 if r[0] is None else r[0] for r in odd_documents())
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in rows) == wanted
    if job not in (queries.source_mix, queries.manifest_proofs):
        # Copies of a row have one result; in a mix each is drawn by itself, and in a manifest each has its own place.
        results = defaultdict(set)
        for r in rows:
            results[r.doc_id].add(str([round(x, 9) if isinstance(x, float) else x for x in r]))
        assert all(len(found) == 1 for doc_id, found in results.items() if doc_id is not None)


def test_odd_items_urls_and_vectors(spark, odd_tables):
    # The one word of the last item is the whole text of document 15.
    assert {(r.doc_id, r.item_id) for r in queries.benchmark_leaks(spark, odd_tables).collect()} == {(3, 1), (15, None)}
    verdicts = [(r.page_id, r.host, r.rule) for r in queries.url_verdicts(spark, odd_tables).collect()]
    assert sorted(verdicts, key=str) == sorted([(1, "a.org", "org/")] * 2 + [
        (2, "", None), (3, "", None), (4, "", None), (None, "b.net", None), (5, "c.com", "com/de/")], key=str)
    groups = sorted(((r.vec_id or 0, r.n_links, r.component_id or 0) for r in queries.vector_groups(spark, odd_tables).collect()))
    assert [g for g in groups if g[0] > 2] == [(i, 0, i) for i in range(3, 9)]
    assert {g[2] for g in groups if g[0] in (1, 2)} == {1}


def test_pipeline_of_odd_documents(spark, odd_tables):
    rows = corpus_pipeline.run(spark, odd_tables).collect()
    assert len({r.doc_id for r in rows}) >= 1 and all(r.size == r._d == "own" for r in rows)
