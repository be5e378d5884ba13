"""Training reports that export each sample as a line of text, for use outside Spark."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadcast.functions.clock import date_digits, parse_minute_digits, time_digits
from roadcast.functions.sample_text import (
    format_sample,
    parse_sample_features,
    parse_sample_label,
)
from roadcast.sources.snapshots import SnapshotStore
from roadcast.workspace import get_num_tasks, run_concurrently


class TrainingReport:
    """A `samples` directory of text files, plus Parquet tables such as per-target accuracy.

    Each line has four tab-separated fields: the URL-encoded target, `yyyyMMdd`, `HHmm` and the
    formatted sample. Lines are globally sorted by target and minute, which keeps each target's
    samples contiguous without a file per target. Writing a report replaces the previous one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._versions = SnapshotStore(spark, path)

    def write(
        self, samples: DataFrame, accuracy: DataFrame, **tables: DataFrame
    ) -> None:
        """Replace the report. `accuracy` has one row per target."""
        sort_keys = ["target_id", "minute_ts"]
        sorted_samples = (
            samples.selectExpr(*sort_keys, "label", "features")
            .repartitionByRange(get_num_tasks(samples), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        fields = [
            "url_encode(target_id)",
            date_digits("minute_ts"),
            time_digits("minute_ts"),
            format_sample("label", "features"),
        ]
        line_expr = rf"concat_ws('\t', {', '.join(fields)})"
        with self._versions.replace() as report_dir:
            write_samples = partial(
                sorted_samples.selectExpr(f"{line_expr} AS value").write.text,
                f"{report_dir}/samples",
            )
            table_writers = (
                partial(df.write.parquet, f"{report_dir}/{name}")
                for name, df in {"accuracy": accuracy, **tables}.items()
            )
            run_concurrently(self.spark, write_samples, *table_writers)

    def folder(self) -> str:
        """Return the directory of the latest complete report."""
        report_dir = self._versions.latest()
        if report_dir is None:
            raise FileNotFoundError(f"no complete report in {self._versions.path}")
        return report_dir

    def read(self) -> DataFrame:
        """Return each sample's `line`, parsed `label` and `features`, and target `accuracy`."""
        report_dir = self.folder()
        lines = self.spark.read.text(f"{report_dir}/samples")
        samples = lines.selectExpr(r"split(value, '\t') AS part").selectExpr(
            "url_decode(part[0]) AS target_id",
            f"{parse_minute_digits('part[1]', 'part[2]')} AS minute_ts",
            "part[3] AS line",
            f"{parse_sample_label('part[3]')} AS label",
            f"{parse_sample_features('part[3]')} AS features",
        )
        accuracy_reader = self.spark.read.schema("target_id STRING, accuracy DOUBLE")
        return samples.join(
            accuracy_reader.parquet(f"{report_dir}/accuracy"), "target_id", "left"
        )
