"""Screening job: rank wells that are permitted but not yet drilled."""

from pyspark.sql import DataFrame, SparkSession

from spudcast.config import Config
from spudcast.evaluation.forecaster import Forecaster
from spudcast.evaluation.runs import get_best_run_id
from spudcast.production.headers import planned_wells
from spudcast.sources.files import require_disjoint_paths
from spudcast.sources.run_store import RunStore
from spudcast.sources.tables import read_with_schema, write_table
from spudcast.training.horizons import screen_wells


def screen(
    spark: SparkSession,
    config: Config,
    headers_path: str,
    output_path: str,
    run_id: str | None = None,
) -> DataFrame:
    """Rank the planned wells in a well header table with a pre-drill model and write the result."""
    require_disjoint_paths(spark, headers_path, output_path)
    store = RunStore(spark, config.run_store)
    forecaster = Forecaster.load(
        store, run_id or get_best_run_id(store, config.experiment)
    )
    planned_df = planned_wells(read_with_schema(spark, headers_path, "well_headers"))
    return write_table(screen_wells(planned_df, forecaster), output_path)
