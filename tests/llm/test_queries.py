"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallypost.llm import queries, queries_sql
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql
from tests.llm.made_up import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)

QUERIES_WITH_SQL = [
    "exact_duplicates",
    "repeated_passages",
    "near_duplicates",
    "language_model_scores",
]
PER_DOCUMENT_QUERIES = [
    *QUERIES_WITH_SQL,
    "toxicity_scores",
    "quality_scores",
    "benchmark_leaks",
    "word_piece_counts",
]
PER_DOCUMENT_QUERIES += ["pseudonymised_documents"]


def write_corpus(folder, documents, labels=(), benchmark=()):
    id_type, text_type = pa.int64(), pa.string()
    tables = {
        "documents": (
            {
                "doc_id": id_type,
                "text": text_type,
                **dict.fromkeys(CONFLICTING_COLUMN_NAMES, text_type),
            },
            documents,
        ),
        "labels": (
            {"doc_id": id_type, "quality": pa.int32(), "toxic": pa.int32()},
            labels,
        ),
        "benchmark": ({"item_id": id_type, "text": text_type}, benchmark),
    }
    for name, (columns, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    texts = [*EDGE_CASE_TEXTS, " ".join(generate_words(random.Random(0), 60))] * 2
    labels = [
        (0, 1, 1),
        (1, None, None),
        (3, 1, 0),
        (3, 1, 1),
        (None, 1, 1),
        (999, 1, 1),
    ]
    benchmark = [(1, None), (None, texts[-1]), (2, "")]
    return {
        "sample": data_dir / "sf0.01",
        "odd": write_corpus(
            tmp_path_factory.mktemp("odd"), list(enumerate(texts)), labels, benchmark
        ),
        "bad_ids": write_corpus(
            tmp_path_factory.mktemp("ids"),
            zip([3, None] * len(texts), texts),
            labels,
            benchmark,
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty"), []),
    }


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Run the selected tests' queries concurrently and yield futures keyed by (query name, dataset)."""
    session = spark.newSession()
    session.conf.set(queries.PSEUDONYM_KEY_SETTING, "a key made up for the test")

    def run_query(name, dataset):
        return getattr(queries, name)(session, str(folders[dataset])).toArrow()

    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "runs" in item.fixturenames
    ]
    cases = dict.fromkeys(
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in tests
    )
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(runs, folders, name, tables):
    assert_tables_equal(
        runs[name, tables].result(),
        run_sql(getattr(queries_sql, name.upper()), folders[tables]),
    )


@pytest.mark.parametrize("name", [*PER_DOCUMENT_QUERIES, "packed_sequences"])
@pytest.mark.parametrize("tables", ["odd", "bad_ids", "empty"])
def test_query_returns_one_result_per_input_row(runs, folders, name, tables):
    result = runs[name, tables].result()
    if name == "packed_sequences":
        result = result.filter(pa.compute.equal(result["piece"], 0))
    assert_tables_equal(
        result.select(["doc_id"]),
        run_sql("SELECT doc_id FROM documents", folders[tables]),
    )


@pytest.mark.parametrize(
    "name, label, least",
    [("toxicity_scores", "toxic", 0.9), ("quality_scores", "quality", 0.97)],
)
@pytest.mark.parametrize("tables", ["sample"])
def test_held_out_accuracy_meets_threshold(runs, folders, name, tables, label, least):
    scored = (
        runs[name, tables]
        .result()
        .join(run_sql("FROM labels", folders[tables]), "doc_id", join_type="inner")
    )
    is_correct = [
        row["predicted"] == row[label] for row in scored.to_pylist() if row["held_out"]
    ]
    assert sum(is_correct) >= least * len(is_correct)


@pytest.mark.parametrize(
    "name, label", [("toxicity_scores", "toxic"), ("quality_scores", "quality")]
)
@pytest.mark.parametrize("tables", ["sample"])
def test_held_out_labels_do_not_affect_scores(
    spark, runs, folders, tmp_path, name, tables, label
):
    scores = runs[name, tables].result()
    held_out_ids = {row["doc_id"] for row in scores.to_pylist() if row["held_out"]}
    labels = [
        (
            (doc_id, 1 - quality, 1 - toxic)
            if doc_id in held_out_ids
            else (doc_id, quality, toxic)
        )
        for doc_id, quality, toxic in collect_sorted_rows(
            run_sql("FROM labels", folders[tables])
        )
    ]
    write_corpus(
        tmp_path,
        collect_sorted_rows(
            run_sql("SELECT doc_id, text FROM documents", folders[tables])
        ),
        labels,
    )
    assert_tables_equal(getattr(queries, name)(spark, str(tmp_path)), scores)


def test_labelled_duplicates_do_not_affect_toxicity_scores(spark, folders, tmp_path):
    documents = collect_sorted_rows(
        run_sql("SELECT doc_id, text FROM documents", folders["sample"])
    )
    labels = collect_sorted_rows(run_sql("FROM labels", folders["sample"]))
    scores = collect_sorted_rows(queries.toxicity_scores(spark, str(folders["sample"])))
    training_ids = {doc_id for doc_id, held_out, *_ in scores if not held_out}
    text = dict(documents)[
        min(doc_id for doc_id, _, toxic in labels if toxic and doc_id in training_ids)
    ]
    new_ids = range(10**9, 10**9 + 300)
    write_corpus(
        tmp_path,
        documents + [(n, text) for n in new_ids],
        labels + [(n, 1, 1) for n in new_ids],
    )
    assert (
        collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path)))[
            : len(scores)
        ]
        == scores
    )


def test_each_pipeline_stage_drops_expected_documents(spark, tmp_path):
    rng = random.Random(3)
    clean = [generate_words(rng, 120) for _ in range(200)]
    benchmark_item = generate_words(rng, 30)
    # "blarf" is a synthetic placeholder for a toxic word.
    toxic = [
        generate_words(rng, 60) + ["blarf"] * 3 + generate_words(rng, 60)
        for _ in range(30)
    ]
    word_lists = [
        *clean,
        generate_words(rng, 50) + apply_random_edits(rng, benchmark_item, 3),
        apply_random_edits(rng, clean[1], 1),
        clean[0],
        *toxic,
    ]
    labels = [
        (doc_id, 1, int(doc_id > 202))
        for doc_id in range(len(word_lists))
        if doc_id % 4
    ]
    write_corpus(
        tmp_path,
        list(enumerate(map(" ".join, word_lists))),
        labels,
        [(7, " ".join(benchmark_item))],
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    for (name, _), expected_count in zip(
        corpus_pipeline.STAGES, [203, 202, 201, 200, 200], strict=True
    ):
        assert sorted(
            pq.read_table(tmp_path / "stages" / name)["doc_id"].to_pylist()
        ) == list(range(expected_count))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]


@pytest.mark.parametrize(
    "stage, left", list(zip(dict(corpus_pipeline.STAGES[:4]), [5, 3, 4, 5]))
)
def test_filter_stage_passes_through_edge_case_rows_and_extra_columns(
    spark, corpus, folders, stage, left
):
    documents_df = with_conflicting_columns(
        corpus([(1, "twice"), (1, "twice"), (None, "no id"), (2, None), (3, "")])
    )
    filtered_df = dict(corpus_pipeline.STAGES)[stage](
        spark, documents_df, str(folders["odd"])
    )
    rows = filtered_df.collect()
    input_rows = documents_df.collect()
    assert (
        filtered_df.dtypes == documents_df.dtypes
        and len(rows) == left
        and all(row in input_rows for row in rows)
    )


def test_pipeline_returns_empty_output_for_empty_input(spark, folders):
    assert corpus_pipeline.run(spark, str(folders["empty"])).isEmpty()
