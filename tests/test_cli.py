"""End-to-end CLI tests. The malformed line in the input file is synthetic."""

import json

import pytest

from shelfkin.cli import main
from shelfkin.sources.store import Snapshot
from tests.datasets import make_activity_frame, make_element_frame, write_tables
from tests.support import timestamp_at, collect_tuples


@pytest.fixture
def shell(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its stdout. `/name` arguments resolve under `tmp_path`."""
    tables = {
        "broker_frames": [
            make_element_frame(1, 9, "New", "space"),
            make_activity_frame(2, 9, 10, 4),
        ],
        "rec_requests": [
            (1, "content_filter", "9", "1", timestamp_at(0)),
            (2, "knn_recommender", "1", "1", timestamp_at(0)),
        ],
    }
    write_tables(tmp_path / "tables", tables)
    for name, text in {
        "titles": 'id\n1;Dune;space\n2;Emma;love\n3;"oops\n',
        "marks": "id\n1;10;5\n2;11;4\n",
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv").write_text(text)
    path_aliases = {
        "/frames": "/tables/broker_frames.parquet",
        "/requests": "/tables/rec_requests.parquet",
    }

    def run_command(command: str) -> str:
        main(
            [
                (
                    f"{tmp_path}{path_aliases.get(arg, arg)}"
                    if arg.startswith("/")
                    else arg
                )
                for arg in command.split()
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_new_book_is_served_only_after_apply_updates_and_rebuild(
    spark, shell, tmp_path
):
    def serve_recommendations() -> list:
        assert shell("serve /requests /models /out") == "2 requests answered.\n"
        bodies = collect_tuples(
            Snapshot.open(spark, tmp_path / "out").read("response_bodies"),
            "request_id",
            "body",
        )
        return [json.loads(body).get("response", {}).get("recs") for _, body in bodies]

    assert (
        shell("start-content /titles /models")
        == "Content model built; 1 lines rejected.\n"
    )
    assert (
        shell("start-ratings /marks /models")
        == "Rating model built; 0 lines rejected.\n"
    )
    assert shell("start-content /titles /models").startswith("Content model reused")
    assert (
        shell("merge catalog /titles /data")
        == shell("merge ratings /marks /data")
        == "2 rows added.\n"
    )
    shell("receive /frames /log --files-per-batch 1")
    assert "activities" in shell("check-messages /log /report")
    assert shell("check-conflicts /log /data") == "No conflicts.\n"
    shell("apply-updates /log /data --clean-up true")
    assert serve_recommendations() == [None, [{"id": 2, "distance": 1.0}]]
    assert "knn_model" in shell("rebuild /data /models")
    assert serve_recommendations() == [
        [{"id": 1, "title": "Dune", "score": 1.0}],
        [{"id": 9, "distance": 0.0}],
    ]


def test_remaining_commands_write_output_tables(spark, shell, tmp_path):
    assert shell("cycle /frames /requests /tables /service") == "2 requests answered.\n"
    table_by_command = {
        "export catalog /service/data": "catalog_files",
        "audit /titles /marks": "quarantine",
        "derive first-deliveries /frames": "first_deliveries",
        "maintain ratings /frames /service/data": "norms",
        "place-new-books /frames /service/models": "new_book_neighbors",
        "serve-stream /requests /service/models": "responses",
    }
    for command, table in table_by_command.items():
        shell(f"{command} /{table}")
        assert f"{table}\t" in shell(f"tables /{table}")
    shell("query decode_messages /tables --output /decoded")
    assert spark.read.parquet(str(tmp_path / "decoded")).count() == 2


def test_rejects_unknown_query(shell):
    with pytest.raises(SystemExit):
        shell("query nonsense /tables")


def test_missing_model_exits_with_clear_error(shell):
    with pytest.raises(SystemExit, match="No table 'catalog' is published"):
        shell("serve /requests /models /out")
