"""Materialise staging, dimension, fact and models of one's own from the raw table.

A model names the tables that it reads, so each is built after those, whatever the
order in which models are given.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from barsmith.operators.dimension import dim_security
from barsmith.operators.facts import fct_daily_metrics
from barsmith.operators.staging import stg_prices, stg_rejected_bars
from barsmith.sources.store import Warehouse

STAGING = "staging/stg_prices"
QUARANTINE = "staging/stg_rejected_bars"
DIMENSION = "marts/dim_security"
FACT = "marts/fct_daily_metrics"
EXPOSURE = "marts/fct_factor_exposure"

# What models can read besides each other.
INPUTS = ("raw", "security_master")


@dataclass(frozen=True)
class Model:
    """A stored table: the names of what it reads, and a function that takes these in order."""

    name: str
    reads: tuple[str, ...]
    build: Callable[..., DataFrame]
    layer: str = "marts"

    @property
    def table(self) -> str:
        return f"{self.layer}/{self.name}"


STANDARD_MODELS = (
    Model("stg_prices", ("raw",), stg_prices, "staging"),
    Model("dim_security", ("stg_prices", "security_master"), dim_security),
    Model("fct_daily_metrics", ("stg_prices", "dim_security"), fct_daily_metrics),
)


@dataclass
class Models:
    """The written tables; ``rows`` counts each, as it was written, in the order of the build."""

    staging: DataFrame
    dimension: DataFrame
    fact: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)


def build_order(models: Sequence[Model]) -> list[Model]:
    """The models, each after those it reads.

    It is an error for two to share a name, for one to read what nothing builds, and
    for models to read each other in a circle.
    """
    known = {m.name: m for m in models}
    if len(known) < len(models) or known.keys() & set(INPUTS):
        raise ValueError(f"models need names of their own: {[m.name for m in models]}")
    for m in models:
        if missing := set(m.reads) - known.keys() - set(INPUTS):
            raise ValueError(f"model {m.name} reads {sorted(missing)}, which no model builds")
    graph = {m.name: [r for r in m.reads if r in known] for m in models}
    return [known[name] for name in TopologicalSorter(graph).static_order()]


def build_models(wh: Warehouse, raw: DataFrame, master: DataFrame,
                 quarantine: bool = False,
                 before_commit: Callable[[str], None] | None = None,
                 own_models: Sequence[Model] = ()) -> Models:
    """Rebuild staging, then the dimension from the written staging, then the fact, and ``own_models``.

    Each table replaces its previous version and is read back before the next
    model uses it, so every model starts from stored data and a rerun from the
    same raw table gives the same tables.  The raw table is never changed.
    With ``quarantine`` the rows staging rejects are written beside it.
    ``before_commit`` is called with each table's name when its rows are written
    but not yet current; an error there leaves the previous version in place.
    """
    order = build_order([*STANDARD_MODELS, *own_models])
    tables = {"raw": raw, "security_master": master}
    rows = {}
    for model in order:
        written = Observation()
        df = model.build(*[tables[name] for name in model.reads])
        tables[model.name] = wh.write(model.table, df.observe(written, F.count(F.lit(1)).alias("n")), before_commit)
        rows[model.name] = written.get["n"]
        if quarantine and model.table == STAGING:
            wh.write(QUARANTINE, stg_rejected_bars(raw))
    return Models(tables["stg_prices"], tables["dim_security"], tables["fct_daily_metrics"],
                  {m.name: tables[m.name] for m in order}, rows)
