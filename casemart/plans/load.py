"""The warehouse load: raw rows to staging, calendar, three dimensions and the fact.

Steps, in order: calendar, staging, location, comorbidity, profile, fact,
integrity check, publish.  Every step writes new segments that no reader
sees; only the final publish (one manifest file) makes them the current
warehouse.  A load that stops anywhere leaves the previous state, and
rerunning it on the same input gives exactly the state of one clean run:
dimensions accumulate without duplicates and keep their keys, staging and
the fact are replaced.
"""

from __future__ import annotations

import datetime as _dt
import logging
import time
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from casemart.operators.lookups import BROADCAST_ROW_LIMIT
from casemart.operators.ordering import first_rows
from casemart.plans.calendar import missing_days
from casemart.plans.dimensions import dimension_candidates, merge_dimension
from casemart.plans.fact import build_fact
from casemart.plans.integrity import STRUCTURAL_RULES, check_integrity, repeated_members
from casemart.plans.staging import stage_notifications
from casemart.sources.raw import require_columns
from casemart.sources.warehouse import Snapshot, Warehouse, count_rows
from casemart.vocabulary import (
    CALENDAR_END,
    CALENDAR_START,
    DIM_COMORBIDITY,
    DIM_LOCATION,
    DIM_PROFILE,
    DIM_TIME,
    FACT,
    STAGING,
    USED_COLS,
)

log = logging.getLogger(__name__)

STEPS = ("calendar", "staging", DIM_LOCATION, DIM_COMORBIDITY, DIM_PROFILE, "fact", "integrity", "publish")


class IntegrityError(RuntimeError):
    """The loaded tables break a key, unique, not-null or reference rule; nothing was published."""


@dataclass
class LoadResult:
    """What a load published."""

    warehouse: Warehouse
    snapshot: Snapshot
    integrity: list[tuple[str, str, int]]
    appended: dict[str, int] = field(default_factory=dict)
    dimension_rows: dict[str, int] = field(default_factory=dict)
    seconds: float = 0.0

    def table(self, name: str) -> DataFrame:
        return self.warehouse.read(name, self.snapshot)

    def fact(self) -> DataFrame:
        return self.table(FACT)


def load_warehouse(
    spark: SparkSession,
    raw: DataFrame,
    warehouse: Warehouse | str,
    *,
    row_cap: int | None = None,
    start: _dt.date = CALENDAR_START,
    end: _dt.date = CALENDAR_END,
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    on_step: Callable[[str], None] | None = None,
) -> LoadResult:
    """Load ``raw`` notification rows into ``warehouse`` and publish the result.

    ``row_cap`` keeps only the first rows in delivery order, or in the order of
    the file where the rows have no delivery columns (all rows when None).  ``on_step`` is called after each step with its name.  Raises
    :class:`~casemart.sources.raw.SchemaError` before writing anything when a
    used column is missing, and :class:`IntegrityError` (publishing nothing)
    when the written tables break a structural rule.  Members that an earlier
    load left more than once stay as they are, with a warning.
    """
    t0 = time.perf_counter()
    require_columns(raw, USED_COLS)
    wh = warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
    base = wh.create_tables()
    snap = base
    done = on_step or (lambda step: None)
    if row_cap is not None:
        raw = first_rows(raw, row_cap)

    # Calendar: add the days (and the unknown day) the warehouse lacks.
    existing_days = wh.read(DIM_TIME, base)
    cal_add = missing_days(existing_days, start, end)
    cal_new = (count_rows(cal_add) if base.tables.get(DIM_TIME)
               else (end - start).days + 2)
    if cal_new:
        snap = snap.append(DIM_TIME, wh.write_segment(DIM_TIME, cal_add))
    done("calendar")

    # Staging: replaced; later steps read the written rows, not the raw input.
    segment = wh.write_segment(STAGING, stage_notifications(raw))
    snap = snap.replace(STAGING, segment)
    staged = wh.read_segments(STAGING, [segment])
    done("staging")

    appended = {DIM_TIME: cal_new}
    sizes = {}
    candidates = dimension_candidates(staged).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The candidates are cached first; the three dimensions are then
        # independent, small jobs and run concurrently.
        candidates.count()

        def merge_one(dim: str):
            merge = merge_dimension(dim, wh.read(dim, base), candidates=candidates)
            segment = wh.write_segment(dim, merge.rows) if merge.count else None
            return merge, segment

        with ThreadPoolExecutor(max_workers=3) as pool:
            merges = list(pool.map(merge_one, (DIM_LOCATION, DIM_COMORBIDITY, DIM_PROFILE)))
        for merge, segment in merges:
            if segment:
                snap = snap.append(merge.table, segment)
            appended[merge.table] = merge.count
            sizes[merge.table] = merge.size
            done(merge.table)
    finally:
        candidates.unpersist()
    sizes[DIM_TIME] = (count_rows(wh.read(DIM_TIME, snap)) if base.tables.get(DIM_TIME)
                       else cal_new)

    fact = build_fact(
        staged,
        wh.read(DIM_LOCATION, snap), sizes[DIM_LOCATION],
        wh.read(DIM_PROFILE, snap), sizes[DIM_PROFILE],
        wh.read(DIM_COMORBIDITY, snap), sizes[DIM_COMORBIDITY],
        start, end, broadcast_limit,
    )
    snap = snap.replace(FACT, wh.write_segment(FACT, fact))
    done("fact")

    report = [
        (r["tabela"], r["regra"], int(r["violacoes"]))
        for r in check_integrity(wh.tables(snap), sizes, broadcast_limit).collect()
    ]
    # A merge only inserts, so it can neither mend repeated members nor add to them.
    broken = [(table, rule, n) for table, rule, n in report if n and rule in STRUCTURAL_RULES
              and not (rule == "natural" and n == repeated_members(wh.read(table, base), table))]
    if broken:
        raise IntegrityError(f"load of {wh.root} not published: {broken}")
    for table, rule, n in report:
        if n:
            log.warning("warehouse %s: %d row(s) break the rule %s/%s", wh.root, n, table, rule)
    done("integrity")

    published = wh.publish(snap, base)
    done("publish")
    return LoadResult(wh, published, report, appended, sizes, time.perf_counter() - t0)
