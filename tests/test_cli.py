"""End-to-end tests that run every CLI command in sequence, as an operator would."""

import shlex
import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoptrail.cli import parse_arguments
from shoptrail.cli.commands import COMMANDS
from tests.support import HEADER, rows, build_zip_archive

# Synthetic events.
EXPORT_CSV = f"{HEADER}\n" + "".join(
    f"2019-{month}-0{1 + n % 3} 08:{n:02}:00 UTC,{event_type},"
    f"{n % 7},10,garden.tools,acme,5.00,{n % 9},s{n}\n"
    for month, count in ((10, 40), (11, 5))
    for n in range(count)
    for event_type in ("view", "cart", "purchase")[: 1 + n % 3]
)

# Pairs of (command line, output path that must have rows afterwards). ~ is the test directory.
CLI_STEPS = [
    (
        "run --archives ~/in --lake ~/lake --database cli --run-id 1 --max-files fact_user=1",
        "lake/fact_user",
    ),
    ("report top-categories --lake ~/lake --database cli --output ~/first", "first"),
    ("list-archives --archives ~/in --output ~/inventory", "inventory"),
    (
        "ingest-archives --archives ~/in --bronze ~/unzipped --report ~/rejects",
        "rejects",
    ),
    ("ingest-csv --staging ~/in --bronze ~/bronze", "bronze"),
    ("ingest-csv-by-header --staging ~/in --output ~/by_header", "by_header"),
    ("audit-bronze --bronze cli.bronze --output ~/audit", "audit"),
    (
        "map-columns --bronze ~/bronze --output ~/mapped --column price string amount double",
        "mapped",
    ),
    (
        "build-silver --bronze ~/bronze --silver ~/clean --quarantine ~/quarantine",
        "clean",
    ),
    ("build-silver --bronze ~/bronze --silver ~/silver", "silver"),
    ("merge-silver --bronze ~/bronze --silver ~/merged", "merged"),
    (
        "backfill-silver --bronze ~/bronze --silver ~/silver --days 2019-10-01 2019-10-03",
        "silver",
    ),
    ("compact-silver --silver ~/silver --max-rows 20", "silver"),
    ("dedup-silver --silver ~/silver --output ~/unique", "unique"),
    ("standardize-silver --silver ~/silver --output ~/standard", "standard"),
    ("enrich-silver --silver cli.silver --output ~/levels", "levels"),
    ("build-gold --silver ~/silver --lake ~/gold --location daily_kpi=~/kpi", "kpi"),
    (
        "build-gold --silver ~/silver --lake ~/lake --tables dim_product_attributes",
        "lake/dim_date",
    ),
    (
        "publish --lake ~/lake --database cli --tables dim_product_attributes",
        "lake/dim_date",
    ),
    ("report top-categories --lake ~/lake --database cli --output ~/top", "top"),
    (
        "report daily-revenue --lake ~/lake --database unpublished --output ~/trend",
        "trend",
    ),
    ("reconcile --silver ~/silver --lake ~/lake --output ~/stale", "stale"),
    (
        "apply-delivery users --silver ~/silver --lake ~/u --number 1 --loaded-from 2020-01-01",
        "u/dim_users",
    ),
    (
        "apply-delivery users --silver ~/lake/silver --lake ~/lake --number 1",
        "lake/user_ledger",
    ),
    ("apply-delivery daily-kpi --silver ~/silver --lake ~/u --number 1", "u/daily_kpi"),
    (
        "deliver --bronze ~/bronze --lake ~/new --database new --number 1",
        "new/churn_features",
    ),
    ("erase-users --users ~/in/leavers --lake ~/new --database new", "new/fact_user"),
    ("churn-features --silver ~/silver --output ~/churn --as-of 2019-11-05", "churn"),
    (
        "propensity-features --silver ~/silver --output ~/buy --label-period 2019-11-02 2019-11-09",
        "buy",
    ),
    ("spend-features --silver ~/silver --output ~/spend", "spend"),
    ("scoring-features --silver ~/silver --output ~/latest --days 7", "latest"),
    ("feature-drift --training ~/churn --features ~/latest --output ~/drift", "drift"),
    (
        "feature-snapshots --silver ~/silver --output ~/snapshots --cutoffs 2019-10-03",
        "snapshots",
    ),
    (
        "detect-robots --silver ~/silver --output ~/bots --limit actions_per_hour=4",
        "bots",
    ),
    (
        "analyze cart-abandonment --silver ~/silver --output ~/carts --set horizon=90",
        "carts",
    ),
    (
        "analyze churn-by-category --silver ~/silver --output ~/rates --without-robots ~/bots",
        "rates",
    ),
    (
        "analyze feed-health --silver ~/silver --output ~/health --set volume_factor=3",
        "health",
    ),
    (
        "category-reach --silver ~/silver --summaries ~/sketches --output ~/reach",
        "reach",
    ),
    ("train churn --features ~/churn --model ~/model", "model/quality"),
    ("score --features ~/latest --model ~/model --output ~/scores", "scores"),
    (
        "score --features ~/latest --model ~/model --output ~/reasons --explain",
        "reasons",
    ),
    ("segment --features ~/churn --output ~/segments --segments 2", "segments/centres"),
    (
        "recommend --silver ~/silver --output ~/offers --count 2",
        "offers/recommendations",
    ),
    (
        "stream daily-kpi --source ~/silver --checkpoint ~/progress --output ~/live",
        "live",
    ),
    (
        "stream open-carts --source ~/silver --checkpoint ~/cart_state --output ~/log",
        "log",
    ),
    ("snapshot open-carts --source ~/log --output ~/open", "open"),
]


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "export.csv").write_text(EXPORT_CSV)
    (tmp_path / "in" / "export.zip").write_bytes(
        build_zip_archive({"export.csv": EXPORT_CSV})
    )
    pq.write_table(pa.table({"user_id": [1]}), tmp_path / "in" / "leavers")
    return tmp_path


def _build_argv(command_line, base_dir):
    return [arg.replace("~", str(base_dir)) for arg in shlex.split(command_line)]


def test_every_command_writes_its_output(spark, folder):
    assert {command_line.split()[0] for command_line, _ in CLI_STEPS} == {
        command.name for command in COMMANDS
    }
    for command_line, output in CLI_STEPS:
        options = parse_arguments(_build_argv(command_line, folder))
        options.run(spark, options)
        assert not spark.read.parquet(f"{folder}/{output}").isEmpty(), command_line

    batch_df, streamed_df = (
        spark.read.parquet(f"{folder}/{name}") for name in ("kpi", "live")
    )
    assert (
        rows(streamed_df, *batch_df.columns)
        == rows(batch_df)
        == rows(spark.table("cli.daily_kpi"))
    )


def test_rejects_unknown_analysis_parameter(spark, datasets, tmp_path):
    command_line = f"analyze rfm-scores --silver ~/silver_events.parquet --output {tmp_path} --set size=1"
    options = parse_arguments(_build_argv(command_line, datasets["odd"]))
    with pytest.raises(ValueError, match="size"):
        options.run(spark, options)


@pytest.mark.parametrize(
    "line",
    [
        "dedup-silver --silver s3a://lake/silver --output s3a://lake/silver/",
        "ingest-csv --staging landing/csv --bronze ./landing",
        "reconcile --silver shop.silver --lake /data/lake --output /data",
    ],
)
def test_rejects_output_path_that_would_overwrite_input(capsys, line):
    with pytest.raises(SystemExit):
        parse_arguments(line.split())
    assert "would destroy" in capsys.readouterr().err


def test_module_entry_point_runs_in_subprocess(folder):
    command_line = (
        "--conf spark.master=local[2] ingest-archives --archives ~/in --bronze ~/bronze"
    )
    argv = [sys.executable, "-m", "shoptrail", *_build_argv(command_line, folder)]
    subprocess.run(argv, check=True, timeout=300, cwd=Path(__file__).parents[1])
    assert pq.read_table(folder / "bronze").num_rows == EXPORT_CSV.count("\n") - 1
