"""TOML batch configuration and the entry point for running a batch by ID.

Each job's TOML table contains its `kind`, the fields of the corresponding job class, and the fields of `Step`. String
values may contain `${name}` variables supplied by the caller; `${period}` is left for the job to substitute.
"""

from __future__ import annotations

import os
import re
import tomllib
from collections.abc import Mapping
from functools import partial
from pathlib import Path
from pkgutil import resolve_name
from typing import Any

from tierhouse.functions.periods import PERIOD_PLACEHOLDER, Grain
from tierhouse.jobs.batch import Batch, Status, Step, WaitFor, advance_batch
from tierhouse.jobs.builds import (
    Builder,
    ExtendHistory,
    Insert,
    Refresh,
    ReloadMart,
    RestateMart,
    SqlQuery,
)
from tierhouse.jobs.changes import Delete, Update
from tierhouse.jobs.exchange import Dump, Export, Extract, Publish
from tierhouse.jobs.loads import Append, AppendReady, Land, Merge, Repair
from tierhouse.sources.feeds import Feed
from tierhouse.sources.jdbc import Database
from tierhouse.sources.warehouse import Warehouse

JOB_TYPES = {
    "land": Land,
    "merge": Merge,
    "repair": Repair,
    "append": Append,
    "append_ready": AppendReady,
    "delete": Delete,
    "update": Update,
    "refresh": Refresh,
    "insert": Insert,
    "reload_mart": ReloadMart,
    "restate_mart": RestateMart,
    "extend_history": ExtendHistory,
    "extract": Extract,
    "dump": Dump,
    "publish": Publish,
    "export": Export,
    "wait_for": WaitFor,
}

_STEP_SETTINGS = ("after", "uses", "retries", "priority")


def run_batch(
    warehouse: Warehouse,
    settings: str | Path,
    batch_id: str,
    variables: Mapping[str, str] | None = None,
    period: str | None = None,
) -> Status:
    """Run a batch for all due periods, or for a single `period`. Returns DONE, or the status that blocked the run."""
    return advance_batch(
        read_batch(settings, batch_id, variables), warehouse, first=period, last=period
    )


def read_batch(
    settings: str | Path, batch_id: str, variables: Mapping[str, str] | None = None
) -> Batch:
    """Load the batch defined under `[batches.<batch_id>]` in a settings file."""
    path = Path(settings)
    config = tomllib.loads(path.read_text(encoding="utf-8"))
    substitutions = {**(variables or {}), "period": PERIOD_PLACEHOLDER}

    def get_section(kind: str, name: str) -> dict[str, Any]:
        if name not in config.get(kind, {}):
            raise ValueError(f"{path} has no [{kind}.{name}]")
        return _substitute_variables(config[kind][name], substitutions)

    parsers = {
        "feed": lambda name: (
            resolve_name(name)
            if ":" in name
            else _parse_feed(**get_section("feeds", name))
        ),
        "database": lambda name: _parse_database(**get_section("databases", name)),
        "rows": lambda spec: (
            resolve_name(spec)
            if isinstance(spec, str)
            else _load_builder(path.parent, **spec)
        ),
        "summarise": resolve_name,
    }

    def build_step(kind: str, **job_config: Any) -> Step:
        if kind not in JOB_TYPES:
            raise ValueError(f"{kind!r} is none of the job kinds {sorted(JOB_TYPES)}")
        step_config = {
            key: job_config.pop(key) for key in _STEP_SETTINGS if key in job_config
        }
        parsed_fields = {
            key: parse(job_config[key])
            for key, parse in parsers.items()
            if key in job_config
        }
        return Step(JOB_TYPES[kind](**job_config | parsed_fields), **step_config)

    batch_config = get_section("batches", batch_id)
    steps = {
        name: build_step(**job_config)
        for name, job_config in batch_config.pop("jobs").items()
    }
    return Batch(
        batch_id, Grain(batch_config.pop("grain")), steps=steps, **batch_config
    )


def _substitute_variables(value: Any, variables: Mapping[str, str]) -> Any:
    if isinstance(value, dict):
        return {
            key: _substitute_variables(item, variables) for key, item in value.items()
        }
    if isinstance(value, list):
        return [_substitute_variables(item, variables) for item in value]
    if not isinstance(value, str):
        return value
    pattern = re.compile(r"\$\{(\w+)\}")
    if missing := set(pattern.findall(value)) - set(variables):
        raise ValueError(f"the settings need the variables {sorted(missing)}")
    return pattern.sub(lambda match: variables[match[1]], value)


def _parse_feed(grain: str, **settings: Any) -> Feed:
    return Feed(grain=Grain(grain), **settings)


def _parse_database(
    password_variable: str | None = None,
    options: Mapping[str, str] | None = None,
    **kwargs: Any,
) -> Database:
    """Build a `Database`, reading the password from an environment variable to keep it out of the settings file."""
    credentials = (
        {"password": os.environ[password_variable]} if password_variable else {}
    )
    return Database(options={**(options or {}), **credentials}, **kwargs)


def _load_builder(
    config_dir: Path,
    file: str | None = None,
    function: str | None = None,
    **settings: Any,
) -> Builder:
    """Create a builder from a SQL `file` relative to `config_dir` or from a `function`, passing it `settings`."""
    return (
        SqlQuery(config_dir / file, **settings)
        if file
        else partial(resolve_name(function), **settings)
    )
