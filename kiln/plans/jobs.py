"""The training workflows: one job, or a preparation step and a training step.

- :func:`train_job` reads one raw upload folder, splits it exactly, fits
  MLlib's boosted trees on the training side, saves the model under
  ``<model folder>/trained_model`` and returns the test report.
- :func:`prepare_step` stores the two sides as CSV split folders;
  :func:`train_step` trains from such folders; :func:`run_pipeline` runs both,
  and :func:`resume_pipeline` restarts it reusing completed split folders.
- :func:`train_every_folder` trains one Newton-boosted model per upload folder and
  lists the folders that cannot be trained.
- Account-table versions of the same steps, and scoring with a saved model.

Every job validates its input before fitting and fails without saving a
model when a feature or the label is missing, null or not numeric, or the
training label does not have exactly two classes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import metrics, saved_models
from kiln.operators.features import is_numeric
from kiln.operators.grouped_newton import fit_groups, predict_groups
from kiln.operators.mllib_gbt import GbtModel, fit_gbt
from kiln.operators.newton import NewtonModel
from kiln.operators.split import grouped_hash_split, train_test_split
from kiln.session import checkpoint_root
from kiln.sources import split_folders, uploads
from kiln.sources.tables import RAW_LABEL

log = logging.getLogger("kiln.jobs")

UPLOAD_LABEL = "default_payment_next_month"
UPLOAD_ID = "id"


@dataclass(frozen=True)
class Settings:
    """Parameters of the training workflow."""

    test_train_ratio: float = 0.25
    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 3
    seed: int = 42
    max_bins: int = 256


PIPELINE_SETTINGS = Settings(learning_rate=0.05)


# -- validation -----------------------------------------------------------------


def training_problems(df: DataFrame, features: list[str], label: str) -> list[str]:
    """Everything that stops ``df`` from being trained on (one aggregation pass)."""
    problems = []
    present = set(df.columns)
    for c in [label] + features:
        if c not in present:
            problems.append(f"column {c!r} is missing")
    usable = [c for c in features if c in present]
    for c in usable:
        if not is_numeric(df.schema[c].dataType):
            problems.append(f"feature {c!r} is not numeric")
    if label in present and not is_numeric(df.schema[label].dataType):
        problems.append(f"label {label!r} is not numeric")
    if problems:
        return problems
    aggs = [F.count(F.when(F.col(c).isNull(), 1)).alias(f"n{i}") for i, c in enumerate([label] + usable)]
    aggs.append(F.count_distinct(F.col(label)).alias("classes"))
    row = df.agg(*aggs).collect()[0]
    for i, c in enumerate([label] + usable):
        if row[f"n{i}"]:
            problems.append(f"column {c!r} has {row[f'n{i}']} null values")
    if row["classes"] != 2:
        problems.append(f"the training label has {row['classes']} classes, not 2")
    return problems


def check_trainable(df: DataFrame, features: list[str], label: str) -> None:
    problems = training_problems(df, features, label)
    if problems:
        raise ValueError("cannot train: " + "; ".join(problems))


# -- shared training core ---------------------------------------------------------


def _model_path(model_dir: str) -> str:
    return f"{model_dir.rstrip('/')}/trained_model"


def fit_and_report(spark: SparkSession, train: DataFrame, test: DataFrame, features: list[str], label: str,
                   model_dir: str, settings: Settings = Settings(), overwrite: bool = False) -> DataFrame:
    """Validate, fit on ``train``, save the model, record training metrics, report on ``test``.

    Both sides are read several times, so they should be stored tables.
    """
    target = _model_path(model_dir)
    saved_models.require_free(spark, target, overwrite)
    check_trainable(train, features, label)
    test_problems = [p for p in training_problems(test, features, label) if "classes" not in p]
    if test_problems:
        raise ValueError("cannot evaluate: " + "; ".join(test_problems))
    model = fit_gbt(train, features, label, settings.n_estimators, settings.learning_rate, settings.max_depth,
                    settings.max_bins, settings.seed)
    model.save(spark, target, overwrite=overwrite)
    fit = metrics.fit_metrics(model.predict(train, [F.col(label).alias("label")])).collect()
    log.info("training split: %s", fit[0].asDict())
    spark.createDataFrame(fit).write.mode("overwrite").parquet(f"{model_dir.rstrip('/')}/training_metrics")
    return metrics.classification_report(model.predict(test, [F.col(label).alias("label")]))


# -- upload folders ---------------------------------------------------------------


def folder_columns(spark: SparkSession, root: str, folder: str) -> list[tuple[str, str]]:
    """(typed column, header name as written) of a folder's layout, in file order."""
    layout = uploads.folder_layouts(uploads.read_lines(spark, root, [folder])).orderBy("position").collect()
    typed = {name for name, _ in uploads.TYPED_COLUMNS}
    out = []
    for r in layout:
        key = " ".join(r["name"].strip().lower().split()).replace(" ", "_")
        if key in typed:
            out.append((key, r["name"]))
    return out


def read_folder(spark: SparkSession, root: str, folder: str, quarantine_dir: str | None = None):
    """Typed rows of one folder with only its own columns, stored once, and its column layout."""
    parsed = uploads.parse_lines(uploads.read_lines(spark, root, [folder]))
    if quarantine_dir:
        uploads.line_errors(parsed).write.mode("overwrite").parquet(quarantine_dir)
    layout = folder_columns(spark, root, folder)
    checkpoint_root(spark)
    rows = uploads.typed_rows(parsed).select(*[c for c, _ in layout]).checkpoint()
    log.info("folder %s: num_features=%d", folder, len(layout) - 2)
    return rows, layout


def _features_of(layout: list[tuple[str, str]]) -> list[str]:
    return [c for c, _ in layout if c not in (UPLOAD_ID, UPLOAD_LABEL)]


def train_job(spark: SparkSession, root: str, folder: str, model_dir: str, settings: Settings = Settings(),
              overwrite: bool = False) -> DataFrame:
    """Single-script job on one upload folder: report rows of the test side."""
    saved_models.require_free(spark, _model_path(model_dir), overwrite)
    rows, layout = read_folder(spark, root, folder, f"{model_dir.rstrip('/')}/quarantine")
    features = _features_of(layout)
    log.info("num_samples=%d num_features=%d", rows.count(), len(features))
    problems = [p for p in training_problems(rows, features, UPLOAD_LABEL) if "classes" not in p]
    if problems:
        raise ValueError("cannot train: " + "; ".join(problems))
    split = train_test_split(rows, settings.test_train_ratio, settings.seed, id_col=UPLOAD_ID).checkpoint()
    train = split.where(~F.col("is_test")).drop("is_test")
    test = split.where(F.col("is_test")).drop("is_test")
    return fit_and_report(spark, train, test, features, UPLOAD_LABEL, model_dir, settings, overwrite)


def side_stats(split: DataFrame, label: str, id_col: str) -> DataFrame:
    """Rows, positives and id sum of each side of a split."""
    return split.groupBy(F.when(F.col("is_test"), "test").otherwise("train").alias("side")).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("positives"),
        F.sum(id_col).cast("bigint").alias("id_sum"))


def write_sides(split: DataFrame, train_dir: str, test_dir: str, id_col: str, names: dict[str, str] | None,
                skip_complete: bool = False) -> None:
    spark = split.sparkSession
    for flag, path in ((False, train_dir), (True, test_dir)):
        if skip_complete and split_folders.folder_complete(spark, path):
            log.info("reusing complete split folder %s", path)
            continue
        side = split.where(F.col("is_test") == F.lit(flag)).drop("is_test")
        split_folders.write_split(side, path, id_col, names)


def prepare_step(spark: SparkSession, root: str, folder: str, train_dir: str, test_dir: str, quarantine_dir: str,
                 settings: Settings = Settings(), resume: bool = False) -> DataFrame:
    """Store exact train and test sides of one folder as CSV split folders.

    Files keep the folder's original column names and order, without the id.
    Malformed lines go to ``quarantine_dir``. Returns rows, positives and id sum
    per side. With ``resume``, a split folder that is complete stays as it is.
    """
    rows, layout = read_folder(spark, root, folder, quarantine_dir)
    split = train_test_split(rows, settings.test_train_ratio, settings.seed, id_col=UPLOAD_ID).checkpoint()
    write_sides(split, train_dir, test_dir, UPLOAD_ID, dict(layout), skip_complete=resume)
    stats = side_stats(split, UPLOAD_LABEL, UPLOAD_ID)
    sides = stats.collect()
    log.info("num_samples=%d num_features=%d", sum(side["rows"] for side in sides), len(layout) - 2)
    return spark.createDataFrame(sides, stats.schema)


def read_split_for_training(spark: SparkSession, path: str) -> DataFrame:
    """A split folder with the label as a whole number and every feature as a double."""
    return split_folders.read_split(spark, path, {RAW_LABEL: "bigint"}, default_type="double")


def train_step(spark: SparkSession, train_dir: str, test_dir: str, model_dir: str,
               settings: Settings = Settings(), overwrite: bool = False) -> DataFrame:
    """Train from stored split folders; features are matched by name."""
    train = read_split_for_training(spark, train_dir)
    test = read_split_for_training(spark, test_dir)
    features = [c for c in train.columns if c != RAW_LABEL]
    missing = [c for c in features + [RAW_LABEL] if c not in test.columns]
    if missing:
        raise ValueError(f"test folder lacks columns {missing}")
    return fit_and_report(spark, train, test.select(RAW_LABEL, *features), features, RAW_LABEL, model_dir,
                          settings, overwrite)


@dataclass(frozen=True)
class PipelineRun:
    """What the two-step run leaves: both split folders and the test report."""

    train_dir: str
    test_dir: str
    report: DataFrame


def run_pipeline(spark: SparkSession, root: str, folder: str, out_dir: str, settings: Settings = PIPELINE_SETTINGS,
                 overwrite: bool = False, resume: bool = False) -> PipelineRun:
    """Prepare, then train. The split folders stay if training fails.

    With ``resume``, a stopped run goes on: complete split folders are reused (the
    uploads are not read again if both are), a partly written one is written anew.
    """
    base = out_dir.rstrip("/")
    saved_models.require_free(spark, _model_path(f"{base}/model"), overwrite)  # before anything is replaced
    train_dir, test_dir = f"{base}/train", f"{base}/test"
    if not resume or not all(split_folders.folder_complete(spark, path) for path in (train_dir, test_dir)):
        prepare_step(spark, root, folder, train_dir, test_dir, f"{base}/quarantine", settings, resume)
    report = train_step(spark, train_dir, test_dir, f"{base}/model", settings, overwrite)
    return PipelineRun(train_dir, test_dir, report)


def train_every_folder(spark: SparkSession, root: str, model_dir: str, settings: Settings = Settings()) -> DataFrame:
    """Report rows of every folder that trains; one 'failed' row for each that cannot.

    A folder fails when one of its own columns has an empty field in a read
    row, or its training label lacks two classes. Small folders are trained and
    scored each in a task, large ones in common boosting passes.
    """
    checkpoint_root(spark)
    lines = uploads.read_lines(spark, root).checkpoint()
    parsed = uploads.parse_lines(lines)
    uploads.line_errors(parsed).write.mode("overwrite").partitionBy("folder").parquet(
        f"{model_dir.rstrip('/')}/quarantine")
    typed = [name for name, _ in uploads.TYPED_COLUMNS]
    name = F.regexp_replace(F.lower(F.trim("name")), r"\s+", "_")
    layouts = uploads.folder_layouts(lines).groupBy("folder").agg(F.collect_set(F.when(name.isin(typed), name)).alias("own"))
    rows = uploads.typed_rows(parsed).checkpoint()
    empty = F.exists(F.array(*[F.col(c).isNull() & F.array_contains("own", c) for c in typed]), lambda is_empty: is_empty)
    per_folder = rows.join(layouts, "folder").groupBy("folder").agg(F.count_if(empty).alias("null_rows"))
    split = _split_each_folder(rows, settings).checkpoint()
    classes = split.where(~F.col("is_test")).groupBy("folder").agg(F.count_distinct(UPLOAD_LABEL).alias("classes"))
    n_classes = F.coalesce("classes", F.lit(0))
    reason = (F.when(F.col("null_rows").isNull(), "the folder has no readable rows")
              .when(~F.array_contains("own", UPLOAD_LABEL) | ~F.array_contains("own", UPLOAD_ID), "the folder has no id or label column")
              .when(F.col("null_rows") > 0, F.concat("null_rows", F.lit(" rows have empty fields in the folder's columns")))
              .when(n_classes != 2, F.concat(F.lit("the training label has "), n_classes, F.lit(" classes, not 2"))))
    status = layouts.join(per_folder, "folder", "left").join(classes, "folder", "left").select("folder", reason.alias("reason")).checkpoint()

    features = [c for c in typed if c not in (UPLOAD_ID, UPLOAD_LABEL)]
    usable = split.join(status.where("reason IS NULL").select("folder"), "folder").checkpoint()
    train = usable.where(~F.col("is_test"))
    # all folders' trees in one table: load it and take a folder's model with for_group
    nodes = fit_groups(train, features, UPLOAD_LABEL, "folder", f"{model_dir.rstrip('/')}/trained_models", settings.n_estimators,
                       settings.learning_rate, settings.max_depth)
    scored = predict_groups(usable.where("is_test"), nodes, features, "folder", UPLOAD_LABEL, F.col(UPLOAD_ID), settings.learning_rate)
    reports = metrics.classification_report(scored, by=["folder"]).select(
        "folder", F.lit("ok").alias("status"), "row", "precision", "recall", "f1", "support", F.lit(None).cast("string").alias("reason"))
    missing = [F.lit(None).cast(kind).alias(c) for c, kind in (("row", "string"), *((c, "double") for c in ("precision", "recall", "f1")), ("support", "bigint"))]
    failed = status.where("reason IS NOT NULL").select("folder", F.lit("failed").alias("status"), *missing, "reason")
    return reports.unionByName(failed)


def _split_each_folder(rows: DataFrame, settings: Settings) -> DataFrame:
    """Exact split of every folder on its own, by its id column."""
    return grouped_hash_split(rows, "folder", F.col(UPLOAD_ID).cast("string"), [F.col(UPLOAD_ID)],
                              settings.test_train_ratio, settings.seed)


def train_on_all_folders(spark: SparkSession, root: str, out_dir: str, settings: Settings = Settings(), overwrite: bool = False) -> PipelineRun:
    """Pool all upload folders, train one model and report how it does on each folder's test rows.

    Rows of folders that lack the id, the label or a feature ('missing_column') and rows
    with an empty field ('empty_field') are listed in ``<out_dir>/set_aside``, malformed lines
    in ``<out_dir>/quarantine``. Every folder's other rows are split exactly and alone; the train
    sides together and the test sides together are stored as two split folders. The report
    has a row for each folder: ``rows`` read, ``usable`` ones, ``test_rows``,
    ``test_positives`` and ``correct`` predictions.
    """
    base = out_dir.rstrip("/")
    saved_models.require_free(spark, _model_path(f"{base}/model"), overwrite)
    checkpoint_root(spark)
    lines = uploads.read_lines(spark, root).checkpoint()
    parsed = uploads.parse_lines(lines)
    uploads.line_errors(parsed).write.mode("overwrite").partitionBy("folder").parquet(f"{base}/quarantine")
    needed = [name for name, _ in uploads.TYPED_COLUMNS]
    features = [c for c in needed if c not in (UPLOAD_ID, UPLOAD_LABEL)]
    name = F.regexp_replace(F.lower(F.trim("name")), r"\s+", "_")
    layouts = uploads.folder_layouts(lines).groupBy("folder").agg(F.count_distinct(F.when(name.isin(needed), name)).alias("columns"))
    empty = F.exists(F.array(*[F.col(c).isNull() for c in needed]), lambda is_null: is_null)
    reason = F.when(F.coalesce("columns", F.lit(0)) < len(needed), "missing_column").when(empty, "empty_field")
    rows = uploads.typed_rows(parsed).join(layouts, "folder", "left").withColumn("reason", reason).drop("columns").checkpoint()
    rows.where("reason IS NOT NULL").select(*uploads.LINE_KEY, UPLOAD_ID, "reason").write.mode("overwrite").parquet(f"{base}/set_aside")

    split = _split_each_folder(rows.where("reason IS NULL"), settings).checkpoint()
    train_dir, test_dir = f"{base}/train", f"{base}/test"
    write_sides(split.select(UPLOAD_ID, *features, UPLOAD_LABEL, "is_test"), train_dir, test_dir, UPLOAD_ID, {UPLOAD_LABEL: RAW_LABEL})
    train = split.where(~F.col("is_test"))
    check_trainable(train, features, UPLOAD_LABEL)
    model = fit_gbt(train, features, UPLOAD_LABEL, settings.n_estimators, settings.learning_rate, settings.max_depth, settings.max_bins, settings.seed)
    model.save(spark, _model_path(f"{base}/model"), overwrite=overwrite)

    label = F.col(UPLOAD_LABEL)
    scored = model.predict(split.where("is_test"), ["folder", UPLOAD_LABEL]).groupBy("folder").agg(
        F.count("*").alias("test_rows"), F.count_if(label == 1).alias("test_positives"), F.count_if(label == F.col("prediction")).alias("correct"))
    read = rows.groupBy("folder").agg(F.count("*").alias("rows"), F.count_if(F.col("reason").isNull()).alias("usable"))
    numbers = ["rows", "usable", "test_rows", "test_positives", "correct"]
    report = layouts.select("folder").join(read, "folder", "left").join(scored, "folder", "left").select(
        "folder", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers])
    return PipelineRun(train_dir, test_dir, report)


def split_every_folder(spark: SparkSession, root: str, settings: Settings = Settings()) -> DataFrame:
    """Per folder: rows, test rows, train rows, test positives and test id sum."""
    rows, _ = uploads.read_upload_folders(spark, root)
    split = _split_each_folder(rows, settings)
    return split.groupBy("folder").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum(F.col("is_test").cast("int")).cast("bigint").alias("test_rows"),
        F.sum((~F.col("is_test")).cast("int")).cast("bigint").alias("train_rows"),
        F.sum(F.when(F.col("is_test") & (F.col(UPLOAD_LABEL) == 1), 1).otherwise(0)).cast("bigint")
        .alias("test_positives"),
        F.sum(F.when(F.col("is_test"), F.col(UPLOAD_ID)).otherwise(0)).cast("bigint").alias("test_id_sum"))


# -- scoring with a saved model -------------------------------------------------


def load_saved_model(spark: SparkSession, model_dir: str) -> GbtModel:
    """The model a job saved under ``<model folder>/trained_model``."""
    return GbtModel.load(spark, _model_path(model_dir))


def score_uploads(spark: SparkSession, root: str, model: GbtModel | NewtonModel, unscored_dir: str) -> DataFrame:
    """Scores of every typed upload row whose folder has all the model's features.

    Rows of folders lacking a feature ('missing_feature') and rows with a null
    feature ('null_feature') are written to ``unscored_dir`` instead.
    """
    lines = uploads.read_lines(spark, root)
    rows = uploads.typed_rows(uploads.parse_lines(lines))
    layouts = uploads.folder_layouts(lines).select(
        "folder", F.regexp_replace(F.lower(F.trim("name")), r"\s+", "_").alias("col"))
    need = model.features
    have = layouts.where(F.col("col").isin(need)).groupBy("folder").agg(
        F.count_distinct("col").alias("n_have"))
    rows = rows.join(have, "folder", "left")
    null_any = F.lit(False)
    for c in need:
        null_any = null_any | F.col(c).isNull()
    reason = (F.when(F.coalesce(F.col("n_have"), F.lit(0)) < len(need), F.lit("missing_feature"))
              .when(null_any, F.lit("null_feature")))
    marked = rows.withColumn("reason", reason).persist(StorageLevel.MEMORY_AND_DISK)
    marked.where(F.col("reason").isNotNull()).select(*uploads.LINE_KEY, "id", "reason").write.mode(
        "overwrite").parquet(unscored_dir)
    good = marked.where(F.col("reason").isNull())
    return model.predict(good, [*uploads.LINE_KEY, "id"]).select(*uploads.LINE_KEY, "id", "probability", "prediction")


def score_accounts(spark: SparkSession, accounts: DataFrame, model: GbtModel | NewtonModel, quarantine_dir: str,
                   id_col: str = "account_id") -> DataFrame:
    """Score each distinct account once; accounts with a null feature go to the quarantine.

    Features are matched by name. The quarantine lists the null columns.
    """
    missing = [c for c in model.features if c not in accounts.columns]
    if missing:
        raise ValueError(f"features used by the model are missing: {missing}")
    once = accounts.dropDuplicates([id_col])
    nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in model.features]))
    marked = once.withColumn("null_columns", nulls).persist(StorageLevel.MEMORY_AND_DISK)
    marked.where(F.size("null_columns") > 0).select(id_col, "null_columns").write.mode("overwrite").parquet(
        quarantine_dir)
    good = marked.where(F.size("null_columns") == 0)
    return model.predict(good, [id_col]).select(id_col, "probability", "prediction")


def evaluate_saved_model(spark: SparkSession, model_dir: str, split_dir: str, label: str) -> DataFrame:
    """Report of a saved model on a stored labelled split folder, without retraining."""
    model = load_saved_model(spark, model_dir)
    types = {label: "bigint"}
    rows = split_folders.read_split(spark, split_dir, types, default_type="double")
    scored = model.predict(rows, [F.col(label).alias("label")])
    return metrics.classification_report(scored)


# -- ingest -------------------------------------------------------------------------

INGEST_ROWS_SCHEMA = ", ".join(
    ["file_name string", "line_no bigint"] + [f"{n} {t}" for n, t in uploads.TYPED_COLUMNS] + ["folder string"])
INGEST_ERRORS_SCHEMA = "file_name string, line_no bigint, reason string, line string, folder string"


def ingest_uploads(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Load every upload folder into ``<target>/rows``, partitioned by folder, and
    its bad lines into ``<target>/quarantine``; one row per folder.

    Partitions are overwritten dynamically: rerunning on the same input, or
    after a stop partway through, replaces each folder's partition whole, so
    every row is stored exactly once.
    """
    lines = uploads.read_lines(spark, root).persist(StorageLevel.MEMORY_AND_DISK)
    parsed = uploads.parse_lines(lines)
    base = target.rstrip("/")
    for frame, name in ((uploads.typed_rows(parsed), "rows"), (uploads.line_errors(parsed), "quarantine")):
        frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("folder").parquet(
            f"{base}/{name}")
    files = lines.groupBy("folder").agg(F.count_distinct("file_name").alias("files"))
    lines.unpersist()
    stored = spark.read.schema(INGEST_ROWS_SCHEMA).parquet(f"{base}/rows").groupBy("folder").agg(
        F.count(F.lit(1)).alias("rows"))
    bad = spark.read.schema(INGEST_ERRORS_SCHEMA).parquet(f"{base}/quarantine").groupBy("folder").agg(
        F.count(F.lit(1)).alias("quarantined"))
    return files.join(stored, "folder", "left").join(bad, "folder", "left").select(
        "folder", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("quarantined"), F.lit(0)).cast("bigint").alias("quarantined"),
        F.col("files").cast("bigint").alias("files"))


def read_ingested_rows(spark: SparkSession, target: str) -> DataFrame:
    """The typed table written by :func:`ingest_uploads`, in the reader's column order."""
    df = spark.read.schema(INGEST_ROWS_SCHEMA).parquet(f"{target.rstrip('/')}/rows")
    return df.select(*uploads.LINE_KEY, *[n for n, _ in uploads.TYPED_COLUMNS])
