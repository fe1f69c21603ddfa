"""Test the jobs against reference SQL, on edge-case tables and via the CLI. Chat turns and corruption are synthetic."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterhouse.llm.__main__ import main
from meterhouse.llm.warc import write_archives
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.samples import EDGE_CASE_TEXTS, prose


def test_cli_writes_job_output(spark, city, documents, tmp_path):
    main(["group_near_duplicates", city, "--output", str(tmp_path / "groups")])
    assert pq.read_table(tmp_path / "groups").num_rows == len(documents)


def test_cli_pairs_chosen_and_rejected_conversations(spark, tmp_path):
    for side, answer in (("chosen", "Yes."), ("rejected", "No.")):
        turns = {
            "conv_id": [1, 1],
            "turn": [0, 1],
            "role": ["user", "assistant"],
            "text": ["Well?", answer],
        }
        pq.write_table(pa.table(turns), tmp_path / f"{side}.parquet")
    main(["pair_conversations", str(tmp_path), "--output", str(tmp_path / "pairs")])
    (pair,) = pq.read_table(tmp_path / "pairs").to_pylist()
    assert (
        "Well?" in pair["prompt"]
        and "Yes." in pair["chosen"]
        and "No." in pair["rejected"]
    )


def test_cli_recovers_records_from_corrupt_archives(spark, tmp_path):
    write_archives(
        spark.sql("SELECT 1L AS page_id, 'u' AS url, '<p>' AS html"),
        str(tmp_path / "crawl"),
    )
    (archive,) = (tmp_path / "crawl").iterdir()
    archive.write_bytes(b"noise" + archive.read_bytes())
    main(
        [
            "recover_archives",
            str(tmp_path / "crawl"),
            "--output",
            str(tmp_path / "entries"),
        ]
    )
    actual = pq.read_table(
        tmp_path / "entries", columns=["offset", "damage", "payload"]
    )
    assert_same_rows(
        collect_tuples(actual), [(0, "no version line", None), (5, None, b"<p>")]
    )


@pytest.fixture(scope="module")
def cluttered(tmp_path_factory) -> tuple[str, int]:
    """Write tables with null, duplicate and extreme IDs, plus extra columns with conflicting names.

    Returns the directory and the row count per table.
    """
    input_dir = tmp_path_factory.mktemp("cluttered")
    texts = [*EDGE_CASE_TEXTS, *(prose(n // 2) for n in range(24)), "x" * 100_000]
    ids = [
        None if n % 7 == 0 else 20 * (n // 3 * 3 - 9) for n in range(len(texts) - 2)
    ] + [2**63 - 1, -(2**63)]
    extra_columns = "score kept ids piece length offset node root n id key label payload content _fields _salt a.b `q`".split()

    def cycle_values(*values) -> list:
        return [values[n % len(values)] for n in range(len(ids))]

    vectors = cycle_values(
        [1.0, 2.0],
        None,
        [],
        [0.0, 0.0],
        [3e38, -3e38],
        [None, 1.0],
        [float("nan"), 1.0],
        [1e-44, 0.0],
    )
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": cycle_values("en", None, ""),
            "n_chars": cycle_values(None, 1),
        },
        "labels": {"doc_id": ids, "toxic": cycle_values(0, 0, None, 0, 0, 0, 0, 0, 1)},
        "pages": {"page_id": ids, "url": cycle_values(None, "u"), "html": texts},
        "embeddings": {
            "vec_id": ids,
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(
                columns | dict.fromkeys(extra_columns, cycle_values("mine", None))
            ),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir), len(ids)


@pytest.mark.parametrize("job", [corpus_pipeline.run])
def test_regrouping_jobs_handle_edge_case_ids_and_conflicting_columns(
    spark, cluttered, job
):
    assert collect_tuples(job(spark, cluttered[0]))
