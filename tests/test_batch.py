"""Test batch job ordering, retries, persisted state, settings and the CLI."""

from dataclasses import dataclass, field
from datetime import datetime, timedelta

import pytest

from tests.awkward import generate_edge_case_tables, write_tables
from tests.helpers import (
    row_counts,
    data_files,
    write_feed_files,
    connect_duckdb,
    make_df,
)
from tierhouse.__main__ import main
from tierhouse.functions.periods import Grain
from tierhouse.jobs.batch import Batch, BatchState, Status, Step, WaitFor, advance_batch
from tierhouse.jobs.settings import read_batch, run_batch
from tierhouse.plans.builders import BATCH_SETTINGS, build_latest_orders_from_increments
from tierhouse.plans.orders import last_activity_time
from tierhouse.queries import history
from tierhouse.queries.batches import (
    LOADING_BATCHES,
    init_all_layers,
    init_detail_layer,
)
from tierhouse.queries.batches_sql import PRODUCT_MIX
from tierhouse.queries.common import create_warehouse
from tierhouse.sources.feeds import MissingDeliveryError

FIRST = "20190313"
SECOND = "20190314"
THIRD = "20190315"

# The database and user are placeholders; the tests never open a connection.
SETTINGS = """
[feeds.thing]
data_file = "thing_${period}.dat"
check_file = "thing_${period}.chk"
grain = "D"
fields = { id = "bigint", name = "string" }

[databases.shop]
url = "jdbc:mysql://db.invalid/shop"
options = { user = "loader" }
password_variable = "SHOP_PASSWORD"

[batches.things]
grain = "D"
first_period = "20190313"
jobs.merge = { kind = "merge", source = "ods.things", target = "dwd.things", keys = ["id"], after = ["land"] }
jobs.land = { kind = "land", feed = "thing", folder = "${inbox}", target = "ods.things" }

[batches.things.jobs.count]
kind = "reload_mart"
rows = { file = "count.sql", tables = { things = "dwd.things" } }
target = "mart.things"
after = ["merge"]

[batches.handover]
grain = "M"
first_period = "201903"
jobs.publish = { kind = "publish", source = "dwd.things", database = "shop", table = "things" }
"""


@dataclass
class FakeJob:
    """A job that records each run and raises the next exception queued in `trouble` for the period, if any."""

    name: str
    runs: list
    trouble: dict = field(default_factory=dict)

    def run(self, warehouse, period):
        self.runs.append((period, self.name))
        if self.trouble.get(period):
            raise self.trouble[period].pop(0)
        return warehouse.spark.range(3)


def make_daily_batch(**steps):
    return Batch("test", Grain.DAY, FIRST, steps)


def test_jobs_run_in_dependency_and_priority_order(warehouse):
    runs = []
    batch = make_daily_batch(
        c=Step(FakeJob("c", runs), after=["a"]),
        a=Step(FakeJob("a", runs), priority=2),
        b=Step(FakeJob("b", runs)),
    )
    assert advance_batch(batch, warehouse, last=SECOND) is Status.DONE
    assert runs == [(period, name) for period in (FIRST, SECOND) for name in "bac"]
    assert BatchState(warehouse, "test").period == THIRD


def test_exhausted_retries_block_downstream_jobs_and_period(warehouse):
    runs = []
    batch = make_daily_batch(
        late=Step(
            FakeJob("late", runs, {FIRST: [MissingDeliveryError()] * 2}), retries=1
        ),
        dependent=Step(FakeJob("dependent", runs), after=["late"]),
        flaky=Step(FakeJob("flaky", runs, {FIRST: [RuntimeError()]}), retries=1),
    )
    assert advance_batch(batch, warehouse) is Status.FILE_MISSING
    state = BatchState(warehouse, "test")
    expected = [
        (FIRST, "late", 2, 2, None),
        (FIRST, "dependent", None, 0, None),
        (FIRST, "flaky", 0, 2, 3),
    ]
    assert (state.period, row_counts(state.statuses())) == (FIRST, row_counts(expected))

    runs.clear()
    assert advance_batch(batch, warehouse, last=FIRST) is Status.DONE
    assert runs == [(FIRST, "late"), (FIRST, "dependent")]


def test_job_error_is_reported_as_failed_not_file_missing(warehouse):
    assert (
        advance_batch(
            make_daily_batch(bad=Step(FakeJob("bad", [], {FIRST: [RuntimeError()]}))),
            warehouse,
        )
        is Status.FAILED
    )


def test_interrupted_batch_resumes_at_unfinished_job(warehouse):
    runs = []
    batch = make_daily_batch(
        a=Step(FakeJob("a", runs)),
        b=Step(FakeJob("b", runs, {SECOND: [SystemExit()]}), after=["a"]),
    )
    with pytest.raises(SystemExit):
        advance_batch(batch, warehouse)
    assert (SECOND, "b", Status.RUNNING, 1, None) in row_counts(
        BatchState(warehouse, "test").statuses()
    )

    runs.clear()
    advance_batch(batch, warehouse, last=THIRD)
    assert runs == [(SECOND, "b"), (THIRD, "a"), (THIRD, "b")]


def test_monthly_batch_waits_for_daily_batch_to_finish_month(warehouse):
    daily_batch = Batch("days", Grain.DAY, "20190330", {"a": Step(FakeJob("a", []))})
    monthly_batch = Batch(
        "months", Grain.MONTH, "201903", {"wait": Step(WaitFor("days"))}
    )
    assert advance_batch(monthly_batch, warehouse) is Status.WAITING
    for last_day, expected_month in (("20190330", "201903"), ("20190331", "201904")):
        advance_batch(daily_batch, warehouse, last=last_day)
        advance_batch(monthly_batch, warehouse)
        assert BatchState(warehouse, "months").period == expected_month


def test_daily_batch_does_not_process_current_day(warehouse):
    runs = []
    start = Grain.DAY.label(datetime.now() - timedelta(days=2))
    advance_batch(
        Batch("test", Grain.DAY, start, {"a": Step(FakeJob("a", runs))}), warehouse
    )
    assert runs[0] == (start, "a")
    assert runs[-1][0] < Grain.DAY.label(datetime.now())


def test_second_grain_batch_runs_one_period_and_advances_to_current_time(warehouse):
    runs = []
    start_time = Grain.SECOND.label(datetime.now())
    for _ in range(2):
        advance_batch(
            Batch(
                "test", Grain.SECOND, "20190313000000", {"a": Step(FakeJob("a", runs))}
            ),
            warehouse,
        )
    (first_period, _), (second_period, _) = runs
    assert (
        "20190313000000"
        == first_period
        < start_time
        <= second_period
        < BatchState(warehouse, "test").period
    )


def test_no_period_starts_after_time_limit(warehouse):
    runs = []
    batch = Batch(
        "test", Grain.DAY, FIRST, {"a": Step(FakeJob("a", runs))}, max_minutes=0
    )
    assert (advance_batch(batch, warehouse), runs) == (Status.OUT_OF_TIME, [])


def test_job_runs_without_soft_dependency_and_reruns_once_available(warehouse):
    runs = []
    batch = make_daily_batch(
        late=Step(
            FakeJob(
                "late",
                runs,
                {
                    FIRST: [
                        RuntimeError(),
                        MissingDeliveryError(),
                        MissingDeliveryError(),
                    ]
                },
            )
        ),
        load=Step(FakeJob("load", runs), after=["late"]),
        build=Step(FakeJob("build", runs), uses=["load"]),
        report=Step(FakeJob("report", runs), after=["build"]),
    )
    attempts = [
        (Status.FAILED, ["late"]),
        (Status.FILE_MISSING, ["late", "build", "report"]),
        (Status.FILE_MISSING, ["late"]),
        (Status.DONE, ["late", "load", "build", "report"]),
    ]
    for expected in attempts:
        runs.clear()
        assert (
            advance_batch(batch, warehouse, last=FIRST),
            [name for _, name in runs],
        ) == expected


def test_concurrent_run_of_same_batch_is_rejected(warehouse):
    state = BatchState(warehouse, "test")
    concurrent_state = BatchState(warehouse, "test")
    state.open(FIRST)
    with pytest.raises(FileExistsError):
        concurrent_state.open(FIRST)


@pytest.mark.parametrize("prerequisite", ["a", "unknown"])
def test_rejects_cyclic_or_unknown_dependencies(prerequisite):
    with pytest.raises(ValueError):
        make_daily_batch(a=Step(FakeJob("a", []), after=[prerequisite]))


@pytest.fixture
def settings_file(tmp_path):
    (tmp_path / "count.sql").write_text(
        "SELECT count(*) AS things FROM IDENTIFIER(:things)"
    )
    (tmp_path / "batches.toml").write_text(SETTINGS)
    return str(tmp_path / "batches.toml")


def test_settings_errors_name_missing_variable_or_batch(settings_file):
    with pytest.raises(ValueError, match="inbox"):
        read_batch(settings_file, "things")
    with pytest.raises(ValueError, match="batches.weekly"):
        read_batch(settings_file, "weekly")


def test_password_is_read_from_environment_and_hidden_from_repr(
    settings_file, monkeypatch
):
    monkeypatch.setenv("SHOP_PASSWORD", "made-up-for-the-test")
    batch = read_batch(settings_file, "handover")
    assert batch.steps["publish"].job.database.options == {
        "user": "loader",
        "password": "made-up-for-the-test",
    }
    assert "made-up" not in repr(batch)


def test_cli_commands(warehouse, inbox, settings_file, tmp_path, capsys):
    def run_cli(*args):
        return main(["--warehouse", warehouse.root, *args])

    initial_df = make_df(
        "id bigint, name string, etl_time string, record_is_delete int",
        (1, "old", "20190312", 0),
    )
    initial_df.write.parquet(str(tmp_path / "opening"))
    write_feed_files(inbox, FIRST, (1, "a"), (2, "b"))
    write_feed_files(inbox, SECOND, (3, "c"))

    assert run_cli("import", "dwd.things", str(tmp_path / "opening")) == 0
    assert (
        run_cli("run", "things", "--settings", settings_file, "--set", f"inbox={inbox}")
        == Status.FILE_MISSING
    )
    assert run_cli("status", "things") == 0
    assert f"things stands at {THIRD}" in capsys.readouterr().out
    assert row_counts(warehouse.read("mart.things")) == row_counts(
        [(FIRST, 2), (SECOND, 3)]
    )

    run_cli("undo", "mart.things", SECOND)
    run_cli("versions", "dwd.things", "--restore", "1")
    assert row_counts(warehouse.read("mart.things")) == row_counts([(FIRST, 2)])
    assert row_counts(warehouse.read("dwd.things")) == row_counts(initial_df)
    run_cli("unused", "mart.things")
    assert f"_backups/stat_time={SECOND}" in capsys.readouterr().out


def test_all_layers_rerun_is_idempotent(spark, awkward):
    warehouse = create_warehouse(spark, awkward)
    variables = {"inbox": init_all_layers(warehouse, FIRST)}
    table_names = (
        "dwd.biz_order",
        "dwd.work_job",
        "dwd.order_attr",
        "staging.business",
        "dim.biz_info",
        "mart.product_mix",
    )

    def run_and_snapshot():
        assert (
            run_batch(warehouse, BATCH_SETTINGS, "all_layers", variables, FIRST)
            is Status.DONE
        )
        return {name: row_counts(warehouse.read(name)) for name in table_names}

    first_snapshot = run_and_snapshot()
    assert first_snapshot["dim.biz_info"] == row_counts(
        history.biz_dimension_daily_load(spark, awkward)
    )
    assert run_and_snapshot() == first_snapshot


def test_all_layers_loads_late_arriving_file_on_next_run(spark, awkward, inbox):
    warehouse = create_warehouse(spark, awkward)
    populated_inbox = init_all_layers(warehouse, FIRST)

    def run(inbox_dir):
        return advance_batch(
            read_batch(BATCH_SETTINGS, "all_layers", {"inbox": inbox_dir}),
            warehouse,
            last=FIRST,
        )

    assert run(str(inbox)) is Status.FILE_MISSING
    assert BatchState(warehouse, "all_layers").period == FIRST
    assert not warehouse.read("mart.product_mix").isEmpty()
    assert run(populated_inbox) is Status.DONE
    assert row_counts(warehouse.read("mart.product_mix")) == row_counts(
        connect_duckdb(awkward).sql(PRODUCT_MIX).fetchall()
    )


def test_dimension_waits_for_upstream_loads_and_removes_decommissioned_business(
    spark, inbox, tmp_path
):
    warehouse = create_warehouse(
        spark, write_tables(tmp_path, generate_edge_case_tables(1, {}))
    )
    init_detail_layer(warehouse)

    def run(*batch_ids):
        return [
            run_batch(warehouse, BATCH_SETTINGS, batch_id, {"inbox": str(inbox)})
            for batch_id in batch_ids
        ][-1]

    def write_delivery(stem, text=""):
        (inbox / f"{stem}.dat").write_text(text)
        (inbox / f"{stem}.chk").touch()

    def get_staged_buids():
        return {row.buid for row in warehouse.read("staging.business").collect()}

    write_delivery("industry_201902")
    write_delivery("industry_201903")
    for day in Grain.DAY.span(FIRST, "20190316"):
        write_delivery(f"work_job_{day}")
        write_delivery(f"order_attr_{day}")
    assert run(*LOADING_BATCHES, "dimension") is Status.WAITING
    assert not warehouse.versioned("staging.business").exists()

    write_delivery("biz_order_his_20190315000000")
    run("near_real_time", "dimension")
    null_time_orders = warehouse.read("input.biz_order_ods").filter(
        last_activity_time().isNull()
    )
    baseline_orders = build_latest_orders_from_increments(
        warehouse, "20190316", "input.biz_order_ods", "input.biz_order_his"
    )
    baseline_buids = {row.buid for row in baseline_orders.select("buid").collect()}
    decommissioned_buid = min(
        baseline_buids
        & get_staged_buids() - {row.buid for row in null_time_orders.collect()}
    )
    write_delivery(
        "biz_order_his_20190316120000",
        f"{decommissioned_buid}\x011\x012030-01-01 00:00:00\n",
    )
    run("near_real_time", "dimension")
    assert get_staged_buids() == baseline_buids - {decommissioned_buid}

    files = data_files(warehouse.root)
    assert run(*LOADING_BATCHES, "dimension") is Status.WAITING
    assert (BatchState(warehouse, "dimension").period, data_files(warehouse.root)) == (
        "20190317",
        files,
    )
