"""Entry point for running a single stage or a full rebuild."""

import logging
import time
from collections.abc import Callable

from tillframe.plans import stages
from tillframe.plans.stages import Counts
from tillframe.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ALL = "all"

STAGES: dict[str, Callable[[Warehouse], Counts]] = {
    "ingest": stages.ingest,
    "rfm": stages.score_customers,
    "segment": stages.segment_customers,
    "basket": stages.mine_baskets,
    "profile": stages.profile_tiers,
    "sort_lines": stages.sort_lines,
    "explore": stages.explore,
    "cluster_study": stages.study_clusters,
}

# The stages of a full rebuild, in dependency order.
REBUILD = ("ingest", "rfm", "segment", "basket", "profile")


def run(
    warehouse: Warehouse, stage: str = ALL, start_at: str | None = None
) -> dict[str, Counts]:
    """Run one named stage, or 'all' for a rebuild, and return the counts of each stage that ran.

    If an input table is missing or partially written, the stage fails with an error naming that table.
    """
    if stage == ALL:
        return run_all(warehouse, start_at or REBUILD[0])
    if stage not in STAGES:
        raise ValueError(
            f"unknown stage {stage!r}; choose from {', '.join([*STAGES, ALL])}"
        )
    if start_at:
        raise ValueError(f"only {ALL!r} can be resumed at a stage")
    start_time = time.monotonic()
    counts = STAGES[stage](warehouse)
    summary = ", ".join(f"{label} {count:,}" for label, count in counts.items())
    log.info("%s: %s (%.1f s)", stage, summary, time.monotonic() - start_time)
    return {stage: counts}


def run_all(warehouse: Warehouse, start_at: str = REBUILD[0]) -> dict[str, Counts]:
    """Rebuild every table by running the ingest, rfm, segment, basket and profile stages in order.

    ``start_at`` resumes an interrupted rebuild: earlier stages are skipped and their stored tables reused.
    """
    if start_at not in REBUILD:
        raise ValueError(
            f"a rebuild can't start at {start_at!r}; choose from {', '.join(REBUILD)}"
        )
    return {
        stage: run(warehouse, stage)[stage]
        for stage in REBUILD[REBUILD.index(start_at) :]
    }
