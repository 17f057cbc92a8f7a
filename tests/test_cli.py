"""End-to-end tests that chain the CLI commands in typical workflows. The provider data is synthetic."""

import json
import shlex
from datetime import datetime
from pathlib import Path

import pytest

from caregrid.catalog import QUERIES
from caregrid.cli import COMMANDS, main
from caregrid.sources.versioned import VersionedTable
from tests.support import append_parquet_file, collect_tuples, write_tables

RECORD = {
    "number": "9000000001",
    "basic": {"first_name": "Ann", "last_name": "Marsh"},
    "taxonomies": [{"code": "2084N0400X", "primary": True}],
    "addresses": [
        {
            "address_1": "1 Elm St.",
            "city": "Alder",
            "state": "ma",
            "postal_code": "010011234",
        }
        | {"address_purpose": "location"}
    ],
}


@pytest.fixture
def run(spark, capsys):
    def run_command(command: str) -> str:
        main(shlex.split(command))
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_pipeline_from_json_file_to_search_response(spark, run, tmp_path):
    geocode = (1, "1 Elm St", "01001", "42.1", "-71.5", datetime(2025, 1, 1))
    data_dir = write_tables(
        tmp_path / "tables",
        {"geocodes": [geocode], "search_requests": [{"request_id": 7}]},
    )
    (tmp_path / "ma.json").write_text(json.dumps([RECORD], indent=2))
    staging_dir = tmp_path / "staged"
    lake_dir = tmp_path / "lake"

    assert "|address|1|1|0|0|1|1|" in run(
        f"stage --files {tmp_path}/ma.json --output {staging_dir}"
    )
    input_args = f"--taxonomy {staging_dir}/taxonomy --address {staging_dir}/address"
    assert "|insert|1|" in run(
        f"merge {input_args} --lake {lake_dir} --load-time 2025-07-01"
    )
    input_args = f"--geocodes {data_dir}/geocodes.parquet --areas {data_dir}/postal_areas.parquet"
    assert "|geocode|1|" in run(f"locate --lake {lake_dir} {input_args}")
    assert "|2|coordinates|" in run(f"history {lake_dir}/silver")
    assert "|MA|1|1|1|" in run(
        f"publish --directory {lake_dir}/silver --output {tmp_path}/warehouse"
    )
    assert "|1|9000000001|" in run(
        f"near --directory {tmp_path}/warehouse --lat 42 --lon -71.5"
    )

    run(
        f"search --requests {data_dir}/search_requests.parquet --directory {lake_dir}/silver --output {tmp_path} --as-json"
    )
    [response] = VersionedTable(spark, f"{tmp_path}/responses").read().collect()
    expected_item = {
        "name": "Ann Marsh",
        "addr1": "1 ELM ST",
        "city": "ALDER",
        "state": "MA",
        "zip": "01001",
    }
    assert (response.request_id, json.loads(response.body)) == (
        7,
        {"items": [expected_item], "total": 1},
    )


def test_pipeline_from_registry_pages_via_extracted_files_to_text_search(run, tmp_path):
    body = json.dumps(
        {"results": [RECORD | {"number": 9000000000 + i} for i in range(40)]}
    )
    page = {
        "run_id": 1,
        "state": "MA",
        "city_rank": 0,
        "page_skip": 0,
        "status_code": 200,
        "body": body,
    }
    geocode = (1, "1 Elm St.", "010011234", "42.1", "-71.5", datetime(2025, 1, 1))
    data_dir = write_tables(
        tmp_path,
        {
            "registry_pages": [page | {"page_id": 1, "fetched_at": geocode[-1]}],
            "geocodes": [geocode],
        },
    )

    assert "|1|MA|40|" in run(
        f"extract --pages {data_dir}/registry_pages.parquet --output {tmp_path}/raw"
    )
    for input_path in (
        "raw",
        "raw/records",
        "raw/records/data/*/checked=accepted/*/*/*.json",
    ):
        assert "|address|40|40|0|0|40|40|" in run(
            f"stage --files {tmp_path}/{input_path} --output {tmp_path}/staged"
        )
    input_args = f"--taxonomy {tmp_path}/staged/taxonomy --address {tmp_path}/staged/address --load-time 2025-07-01"
    assert "|insert|40|" in run(
        f"merge {input_args} --geocodes {data_dir}/geocodes.parquet --lake {tmp_path}/lake"
    )

    find_command = f"find --directory {tmp_path}/lake/silver --limit 1 --offset 2"
    assert "|3|9000000002|AnnMarsh|1ELMST|ALDER|MA|01001|0.0|40|" in run(
        f"{find_command} --text MARSH --lat 42.1 --lon -71.5"
    )
    assert "|01001|NULL|40|" in run(f"{find_command} --text elm")
    assert "Marsh" not in run(f"{find_command} --text oak") + run(
        f"{find_command} --states RI"
    )


def test_all_queries_and_commands_are_documented():
    repo_root = Path(__file__).parents[1]
    readme, query_docs = (
        (repo_root / name).read_text() for name in ("README.md", "docs/queries.md")
    )
    assert [name for name in QUERIES if f"`{name}`" not in query_docs] == []
    assert [
        command
        for command in COMMANDS
        if f"`{command.__name__.replace('_', '-')}" not in readme
    ] == []


def test_strict_merge_exits_with_validation_errors(run, odd_folder, tmp_path):
    input_args = f"--taxonomy {odd_folder}/stg_taxonomy.parquet --address {odd_folder}/stg_address.parquet"
    with pytest.raises(SystemExit, match="too_long:state"):
        run(f"merge {input_args} --lake {tmp_path} --load-time 2025-07-01 --strict")


def test_lake_bootstrap_requires_unique_keys(run, odd_rows, tmp_path):
    providers = odd_rows["silver_provider"]
    data_dir = write_tables(tmp_path, {"silver_provider": providers})
    load_command = f"load-pages --pages {data_dir}/registry_pages.parquet --start-from {data_dir}/silver_provider.parquet"
    assert f"|silver|{len(providers)}|0|" in run(
        f"{load_command} --lake {tmp_path}/first --load-time 2025-07-01"
    )

    append_parquet_file(tmp_path, "silver_provider", providers[:1])
    with pytest.raises(SystemExit, match="'repeated:key': 1"):
        run(f"{load_command} --lake {tmp_path}/second --load-time 2025-07-01")


def test_query_sql_and_stream_commands_run_on_data_dir(
    spark, run, odd_folder, tmp_path
):
    assert all(
        name in run("list") for name in ("staging_audit", "stream_search_windows")
    )
    run(f"query staging_audit --tables {odd_folder} --output {tmp_path}/audit")
    assert ("address_rows", 500) in collect_tuples(
        spark.read.parquet(f"{tmp_path}/audit")
    )
    assert "|500|" in run(
        f"sql 'SELECT count(*) FROM stg_address' --tables {odd_folder}"
    )
    run(f"stream traffic --tables {odd_folder} --output {tmp_path}/traffic")
    assert "|batch-0|" in run(f"history {tmp_path}/traffic/hours")
