"""The categorical encoder and numeric scaler fitted for a feature table or model."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from spudcast.features.encoder import Encoder
from spudcast.features.scaler import Scaler
from spudcast.production.wells import filter_oil_producers
from spudcast.session import run_concurrently
from spudcast.sources.tables import write_table


@dataclass(frozen=True)
class Transformers:
    """Preprocessing steps that convert raw features to model inputs."""

    encoder: Encoder
    scaler: Scaler

    @classmethod
    def fit(cls, wells_df: DataFrame) -> "Transformers":
        """Fit the encoder and scaler. ``wells_df`` is scanned repeatedly, so materialise it first."""
        fit_tasks = [lambda: Encoder.fit(wells_df), lambda: Scaler.fit(wells_df)]
        return cls(*run_concurrently(wells_df.sparkSession, fit_tasks))

    @classmethod
    def load(
        cls, spark: SparkSession, encoders_path: str, scaler_path: str
    ) -> "Transformers":
        """Load saved transformers without modifying their files."""
        return cls(Encoder.load(spark, encoders_path), Scaler.load(spark, scaler_path))

    def save(self, encoders_path: str, scaler_path: str) -> None:
        """Save the encoder and scaler as tables that ``load`` can read."""
        spark = self.encoder.classes.sparkSession
        write_tasks = [
            lambda: write_table(self.encoder.classes, encoders_path),
            lambda: write_table(self.scaler.to_table(spark), scaler_path),
        ]
        run_concurrently(spark, write_tasks)

    def transform(
        self, df: DataFrame, without_median: float | None = None
    ) -> DataFrame:
        """Impute, scale and encode the features of ``df``; other columns pass through."""
        return self.encoder.transform(self.scaler.transform(df, without_median))

    def prepare_wells(self, wells_df: DataFrame) -> DataFrame:
        """Return model inputs for the oil-producing wells in a materialised well table.

        Medians missing from the scaler are computed from all wells, before filtering.
        """
        transformers = replace(self, scaler=self.scaler.with_medians_from(wells_df))
        return transformers.transform(filter_oil_producers(wells_df))
