"""Model storage and the registry of training runs.

A model is identified by its path, `<root>/<target>_<yyyyMMddHHmmss>`, with an optional tag suffix
to distinguish versions from the same second. Saved models are immutable: retraining creates a new
path, and older versions are retained. The root can be on any file system configured in Spark.
"""

import logging
import re
from functools import reduce
from typing import NamedTuple, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr, lit

from roadcast import schemas
from roadcast.defaults import CLASSES
from roadcast.functions.clock import (
    date_digits,
    extract_day_start,
    second_digits,
    time_digits,
)
from roadcast.functions.sql import Sql, aggregate
from roadcast.operators.registry import filter_accepted_runs, with_default_settings
from roadcast.sources import files
from roadcast.sources.tables import ScanFilter, Table, empty_dataframe
from roadcast.workspace import materialize, get_parallelism

_MAX_NAME_LENGTH = 200
_PATH_DATE_PATTERN = "_([0-9]{8})[0-9]{6}(-[0-9A-Za-z]+)?$"


class _ModelFormat(NamedTuple):
    """A model format's relative file path, Spark data source, schema and weights expression."""

    file: str
    source: str
    schema: str
    weights: Sql


_JSON_FORMAT = _ModelFormat(
    "weights.json", "text", "value STRING", f"from_json(value, '{schemas.WEIGHTS}')"
)
# `spark.mllib` stores the weights as one flat vector, omitting the all-zero row for class 0.
_MLLIB_N_FEATURES_EXPR = f"int(size(weights.values) / {CLASSES - 1})"
_MLLIB_FORMAT = _ModelFormat(
    "data/part-*",
    "parquet",
    "weights STRUCT<values ARRAY<DOUBLE>>",
    f"""CASE WHEN size(weights.values) % {CLASSES - 1} = 0 THEN transform(
        sequence(0, {CLASSES - 1}),
        n -> slice(array_repeat(0D, {_MLLIB_N_FEATURES_EXPR}) || weights.values, n * {_MLLIB_N_FEATURES_EXPR} + 1, {_MLLIB_N_FEATURES_EXPR}))
    END""",
)


class ModelStore(Protocol):
    """Model storage interface used by jobs."""

    root: str

    def save(self, models: DataFrame) -> None:
        """Save each `(model_path, weights)` row, skipping paths that already hold a model."""

    def load(self, requested: DataFrame) -> DataFrame:
        """Load `(model_path, weights)` for at least the existing `model_path`s in `requested`.

        A missing or corrupt model affects only its own target, but a missing root raises an error.
        """


def with_model_path(runs: DataFrame, root: str, tag: Sql = "NULL") -> DataFrame:
    """Add a `model_path` column built from `target_id`, `trained_at` and an alphanumeric `tag`.

    IDs are URL-encoded to prevent path traversal outside `root`, or hashed if too long for a
    file name.
    """
    encoded_id = "url_encode(target_id)"
    safe_id = f"if(length({encoded_id}) <= {_MAX_NAME_LENGTH}, {encoded_id}, sha2(target_id, 256))"
    timestamp_parts = ", ".join(
        fmt("trained_at") for fmt in (date_digits, time_digits, second_digits)
    )
    name = expr(
        f"concat_ws('-', concat('/', {safe_id}, '_', {timestamp_parts}), {tag})"
    )
    return runs.withColumn("model_path", concat(lit(root.rstrip("/")), name))


class ModelTable:
    """A table with one row per model, partitioned by the date in its path. Scales to millions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        path_date = extract_day_start("model_path", _PATH_DATE_PATTERN)
        self._table = Table(
            spark, root, schemas.SAVED_MODELS, ["model_path"], dated_by=path_date
        )

    def save(self, models: DataFrame) -> None:
        self._table.insert_missing(models)

    def load(self, requested: DataFrame) -> DataFrame:
        rows_with_path = requested.where("model_path IS NOT NULL")
        if not files.exists(self.spark, self.root) and not rows_with_path.isEmpty():
            raise FileNotFoundError(f"there is no table of models at {self.root}")
        return self._table.read(self._table.around(rows_with_path))


class ModelFolders:
    """A store with one JSON file in each `model_path` directory, for readers without Spark.

    Directories saved by `spark.mllib`'s `LogisticRegressionModel` also load, from any location, so
    existing models can still be served. Tasks write and read the files, but directories are
    committed and listed sequentially, so `ModelTable` is faster for large numbers of targets.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)

    def save(self, models: DataFrame) -> None:
        """Stage each new model, then rename it, so an interrupted job publishes no partial model."""
        with files.draft_folder(self.spark, self.root) as staging_dir:
            new_models = models.join(self.load(models), "model_path", "left_anti")
            serialized = materialize(
                new_models.selectExpr(
                    "model_path",
                    "sha1(model_path) AS draft",
                    "to_json(weights) AS text",
                )
            )
            repartitioned = serialized.drop("model_path").repartition(
                get_parallelism(self.spark), "draft"
            )
            repartitioned.write.mode("append").partitionBy("draft").text(staging_dir)
            move = files.make_file_mover(self.spark, self.root)
            for path, path_hash in serialized.drop("text").toLocalIterator():
                partition_dir = f"{staging_dir}/draft={path_hash}"
                move(
                    f"{_escape_glob(partition_dir)}/part-*",
                    f"{partition_dir}/{_JSON_FORMAT.file}",
                )
                move(_escape_glob(partition_dir), path)

    def load(self, requested: DataFrame) -> DataFrame:
        """Load the requested models, matching directories by path date, or by name if undated."""
        paths = requested.select("model_path").where("model_path LIKE '%/_%'")
        date_expr = f"nullif(regexp_extract(model_path, '{_PATH_DATE_PATTERN}', 1), '')"
        locations = aggregate(
            paths,
            ["regexp_replace(model_path, '/[^/]*$', '') AS parent"],
            f"collect_set({date_expr}) AS dates",
            f"collect_set(substring_index(model_path, '/', -1)) FILTER (WHERE {date_expr} IS NULL)",
        ).collect()
        if locations and not files.is_folder(self.spark, self.root):
            raise FileNotFoundError(f"there is no folder of models at {self.root}")
        model_dfs = [empty_dataframe(self.spark, schemas.SAVED_MODELS)]
        for parent, dates, undated_names in locations:
            patterns = [
                *(f"*_{date}*" for date in dates),
                *map(_escape_glob, undated_names),
            ]
            try:
                model_dfs += self._read(parent, patterns)
            except (Py4JJavaError, IllegalArgumentException) as error:
                if parent == self.root:
                    raise
                logging.getLogger(__name__).warning(
                    "models in %s are unreachable: %s", parent, error
                )
        models = reduce(lambda left, right: left.union(right), model_dfs)
        return models.join(paths, "model_path", "left_semi").dropDuplicates(
            ["model_path"]
        )

    def _read(self, parent: str, patterns: list[str]) -> list[DataFrame]:
        """Read matching model directories under `parent`, with one DataFrame per format found."""
        model_dfs = []
        for fmt in (_JSON_FORMAT, _MLLIB_FORMAT):
            globs = [
                f"{_escape_glob(parent)}/{pattern}/{fmt.file}" for pattern in patterns
            ]
            if matched_globs := [
                glob for glob in globs if files.has_glob_match(self.spark, glob)
            ]:
                reader = self.spark.read.options(
                    wholetext=True, ignoreCorruptFiles=True
                )
                segments = "split(replace(_metadata.file_path, '+', '%2B'), '/')"
                name = expr(
                    f"url_decode(element_at({segments}, -{fmt.file.count('/') + 2}))"
                )
                raw_df = reader.load(matched_globs, fmt.source, fmt.schema)
                path = concat(lit(f"{parent}/"), name)
                model_dfs.append(raw_df.select(path, expr(fmt.weights)))
        return model_dfs


class ModelRegistry(Table):
    """The log of accepted training runs. Registering a run promotes its model to serving.

    Runs with no recorded lookback or fill value, as in older logs, use the defaults.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.REGISTERED_RUNS, ["target_id", "run_id"])

    def read(self, part: ScanFilter = ScanFilter()) -> DataFrame:
        return with_default_settings(super().read(part))

    def register(self, runs: DataFrame) -> None:
        """Insert accepted runs that are not yet registered. Existing runs are retained."""
        self.insert_missing(with_default_settings(filter_accepted_runs(runs)))


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
