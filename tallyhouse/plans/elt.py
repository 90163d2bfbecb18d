"""Recurring ELT job: ingest CSV exports, update each layer, run data quality checks and publish the marts."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from time import sleep

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tallyhouse.models.registry import LAYERS, MODELS
from tallyhouse.plans.build import BuildOptions, BuildResult, QualityGateError
from tallyhouse.plans.warehouse import PRODUCTION, Warehouse
from tallyhouse.session import time_limit
from tallyhouse.sources.exports import open_exports

log = logging.getLogger(__name__)

# Invalid arguments and rejected data fail deterministically, so retrying won't help.
_NON_RETRYABLE_ERRORS = (
    AnalysisException,
    LookupError,
    QualityGateError,
    TypeError,
    ValueError,
)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry a failed stage with exponential backoff, doubling from `first_pause` up to `longest_pause` seconds."""

    retries: int = 3
    first_pause: float = 60
    longest_pause: float = 900

    def run[T](self, stage_name: str, stage: Callable[[], T]) -> T:
        for attempt in range(self.retries):
            try:
                return stage()
            except _NON_RETRYABLE_ERRORS:
                raise
            except Exception:
                delay = min(self.first_pause * 2**attempt, self.longest_pause)
                log.warning(
                    "the %s stage failed; trying again in %g s",
                    stage_name,
                    delay,
                    exc_info=True,
                )
                sleep(delay)
        return stage()


DEFAULT_RETRY_POLICY = RetryPolicy()

# Builds that exceed this are considered hung. The initial build of a large warehouse needs a longer timeout, or none.
BUILD_TIMEOUT_SECONDS = 600


def build_with_timeout(
    warehouse: Warehouse,
    select: Collection[str] = MODELS,
    *,
    seconds: float | None = BUILD_TIMEOUT_SECONDS,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
    **options,
) -> BuildResult:
    """Run `Warehouse.build` with a per-attempt timeout and retries. Each attempt resumes from the published state."""

    def attempt_build() -> BuildResult:
        with time_limit(warehouse.spark, seconds):
            return warehouse.build(select, **options)

    return retry.run("build", attempt_build)


def run_elt(
    spark: SparkSession,
    source: str,
    location: str,
    target: str = PRODUCTION,
    *,
    user: str | None = None,
    hold_back: bool = False,
    missing_tokens: Sequence[str] = (),
    through_file: tuple[str, int] | None = None,
    stop_after: str = LAYERS[-1],
    seconds: float | None = BUILD_TIMEOUT_SECONDS,
    retry: RetryPolicy = DEFAULT_RETRY_POLICY,
    **build_options,
) -> BuildResult | None:
    """Load the exports in the `source` folder into the warehouse at `location`, and build `target`.

    All progress is stored with the tables, so the same call handles an initial deployment, an hourly run and a
    restart. `through_file` and `stop_after` (a layer) end a run early, and the next run resumes from there.
    Returns None if files are still pending, since building would advance the watermarks past their rows.

    `through_file`, `hold_back` and `missing_tokens` are passed to `Landing.load_exports`, and the remaining options
    to `build_with_timeout`.
    """
    warehouse = Warehouse(spark, location, target, user)
    layers = LAYERS[: LAYERS.index(stop_after) + 1]
    options = BuildOptions(**build_options)
    if layers != LAYERS and not (options.gate_from or options.check_changes_only):
        # Defer non-blocking full-table checks to the run that builds the final layer.
        build_options["checks"] = ()

    def load() -> int:
        return warehouse.landing.load_exports(
            open_exports(spark, source), through_file, missing_tokens, hold_back
        )

    if pending_count := retry.run("load", load):
        log.info("%d files are still waiting, so nothing is built yet", pending_count)
        return None
    selected_models = [name for name, model in MODELS.items() if model.layer in layers]
    return build_with_timeout(
        warehouse, selected_models, seconds=seconds, retry=retry, **build_options
    )
