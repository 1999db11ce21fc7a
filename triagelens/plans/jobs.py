"""Runnable jobs: each reads the tables of a source folder and returns a DataFrame.

A job function takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet file per table (``ticket_history.parquet``, ``severity_lexicon.parquet``
and so on).  The work itself is done by the DataFrame functions of
:mod:`triagelens.operators`; this module only wires tables to them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triagelens import __version__
from triagelens.config import ABLATION_MODEL, AuditConfig, BoostingParams
from triagelens.operators import boosting as B
from triagelens.operators import evaluation as E
from triagelens.operators import evidence as V
from triagelens.operators import features as FE
from triagelens.operators import labeling as L
from triagelens.operators import model as M
from triagelens.operators import reports as R
from triagelens.operators import sampling as SA
from triagelens.operators import uploads as U
from triagelens.operators.lexicon import lexicon_gaps as missing_terms
from triagelens.operators.lexicon import phrase_impact
from triagelens.session import bounded_broadcast, durable_dir, new_run_dir, shared_dir
from triagelens.sources import exports as X
from triagelens.sources import versions as VS
from triagelens.sources.tables import ARRIVAL_SCHEMA, load_config, read_history, read_table, table_path
from triagelens.streaming import arrivals as ST

LABEL_TABLES = ("severity_lexicon", "priority_scale")


def labelled_history(
    spark: SparkSession, source_dir: str, tables: tuple[str, ...] = LABEL_TABLES
) -> tuple[DataFrame, DataFrame, AuditConfig]:
    """Labelled ticket_history, its per-category medians and the config used.

    The medians are computed once; being one row per category string they are
    fetched behind a size check and reused as a local relation by every
    consumer (the labelling join and the category report).
    """
    cfg = load_config(spark, source_dir, tables=tables)
    history = read_history(spark, source_dir)
    medians, _ = bounded_broadcast(L.category_median_hours(history), cfg.max_broadcast_rows)
    baselines = medians.select("Issue_Category", medians["median_hours"].alias("baseline_hours"))
    return L.pseudo_labels(history, cfg, baselines), medians, cfg


def _labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    return labelled_history(spark, source_dir)[0]


# --- labelling -------------------------------------------------------------


def ticket_pseudo_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every history row with its signals, inferred severity, delta and flag."""
    return _labelled(spark, source_dir)


def keyword_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keyword score of subject and description and the text severity band."""
    cfg = load_config(spark, source_dir, tables=("severity_lexicon",))
    return L.keyword_scores(read_history(spark, source_dir), cfg)


def category_median_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median resolution hours per category string."""
    return L.category_median_hours(read_history(spark, source_dir))


def approx_median_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based median hours per category for inputs too large for exact counts."""
    return L.approx_median_hours(read_history(spark, source_dir))


def resolution_severity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolution time relative to the category median, banded into a severity."""
    return L.resolution_severity(read_history(spark, source_dir))


def matched_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """First urgency and escalation phrases found in each ticket, as evidence."""
    cfg = load_config(spark, source_dir, tables=("severity_lexicon",))
    return L.matched_phrases(read_history(spark, source_dir), cfg)


def ablation_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text-only, time-only and fused labels of every ticket."""
    return L.ablation_labels(_labelled(spark, source_dir))


def fusion_weight_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mismatch rate and agreement with assigned priority per text weight."""
    return L.fusion_weight_sweep(_labelled(spark, source_dir))


# --- reports ---------------------------------------------------------------


def priority_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets per assigned priority string."""
    return R.priority_distribution(read_history(spark, source_dir))


def category_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets per category string."""
    return R.category_distribution(read_history(spark, source_dir))


def resolution_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of resolution hours."""
    return R.resolution_summary(read_history(spark, source_dir))


def median_hours_by_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median resolution hours per assigned priority string."""
    return R.median_hours_by_priority(read_history(spark, source_dir))


def signal_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets per band of each signal."""
    return R.signal_distribution(_labelled(spark, source_dir))


def signal_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of tickets whose two signals agree."""
    return R.signal_agreement(_labelled(spark, source_dir))


def label_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mismatch count and rate with positive and negative deltas."""
    return R.label_summary(_labelled(spark, source_dir))


def delta_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets per severity delta."""
    return R.delta_distribution(_labelled(spark, source_dir))


def priority_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assigned priority by inferred severity over all tickets."""
    labelled, _, cfg = labelled_history(spark, source_dir)
    return R.priority_crosstab(labelled, cfg)


def flagged_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assigned priority by inferred severity over flagged tickets."""
    labelled, _, cfg = labelled_history(spark, source_dir)
    return R.flagged_crosstab(labelled, cfg)


def audit_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline audit figures."""
    return R.audit_kpis(_labelled(spark, source_dir))


def mismatch_type_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hidden crises and false alarms among flagged tickets."""
    return R.mismatch_type_share(_labelled(spark, source_dir))


def agent_mismatch_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mismatch figures per assigned agent."""
    return R.agent_mismatch_rate(_labelled(spark, source_dir))


def customer_mismatch_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mismatch figures per normalised customer address."""
    return R.customer_mismatch_rate(_labelled(spark, source_dir))


def monthly_mismatch_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mismatch figures per submission month."""
    return R.monthly_mismatch_trend(_labelled(spark, source_dir))


def channel_mismatch_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mismatch figures per intake channel."""
    return R.channel_mismatch_rate(_labelled(spark, source_dir))


def category_mismatch_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which categories are mis-triaged most often, with their median hours."""
    labelled, medians, _ = labelled_history(spark, source_dir)
    return R.category_mismatch_rate(labelled, medians)


def delta_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean delta of flagged tickets per category and channel."""
    return R.delta_heatmap(_labelled(spark, source_dir))


def assigned_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Agreement of each signal and of the fusion with assigned priority."""
    return R.assigned_agreement(_labelled(spark, source_dir))


def flagged_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded sample of up to 1000 flagged tickets for the score-versus-time scatter."""
    return R.flagged_sample(_labelled(spark, source_dir))


def category_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly median hours per category against its median over all history, to see stale baselines."""
    return L.category_drift(read_history(spark, source_dir))


def lexicon_phrase_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per lexicon phrase, the tickets it hits and the labels that depend on it."""
    labelled, _, cfg = labelled_history(spark, source_dir)
    return phrase_impact(labelled, read_table(spark, source_dir, "severity_lexicon"), cfg)


def lexicon_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words and word pairs that mark urgent or routine tickets the phrase lists say nothing about."""
    cfg = load_config(spark, source_dir, tables=LABEL_TABLES)
    return missing_terms(read_history(spark, source_dir), cfg)


# --- features --------------------------------------------------------------

FEATURE_TABLES = ("severity_lexicon", "priority_scale", "category_weights", "channel_weights")


def metadata_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category baseline severity and channel weight of each ticket."""
    cfg = load_config(spark, source_dir, tables=("category_weights", "channel_weights"))
    return FE.metadata_weights(read_history(spark, source_dir), cfg)


def categorical_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer codes of category and channel strings, as the model encodes them."""
    return FE.categorical_codes(read_history(spark, source_dir))


def word_ngrams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document and occurrence counts of word unigrams and bigrams per text field."""
    return FE.word_ngrams(read_history(spark, source_dir))


def char_ngrams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document and occurrence counts of character 3- to 5-grams per text field."""
    return FE.char_ngrams(read_history(spark, source_dir))


def _vocabulary(spark: SparkSession, source_dir: str, fields: tuple[tuple[str, str], ...] = FE.TEXT_FIELDS) -> DataFrame:
    history = read_history(spark, source_dir)
    return FE.tfidf_vocabulary(FE.word_ngrams(history, fields), history.count())


def tfidf_vocabulary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capped subject and description vocabularies with their idf."""
    return _vocabulary(spark, source_dir)


def _tfidf(spark: SparkSession, source_dir: str, field: str) -> DataFrame:
    # Each field has a vocabulary of its own, so the other field's words need no count.
    own = tuple((name, text) for name, text in FE.TEXT_FIELDS if name == field)
    vocabulary = FE.collect_vocabulary(_vocabulary(spark, source_dir, own))
    weighted = FE.with_tfidf(read_history(spark, source_dir), vocabulary)
    return weighted.select("Ticket_ID", f"{field}_tfidf.indices", f"{field}_tfidf.values")


def tfidf_subject(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised tf-idf weights of each subject over the subject vocabulary."""
    return _tfidf(spark, source_dir, "subject")


def tfidf_description(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised sublinear tf-idf weights of each description."""
    return _tfidf(spark, source_dir, "description")


def structured_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve structured model features of each labelled ticket."""
    labelled, _, cfg = labelled_history(spark, source_dir, tables=FEATURE_TABLES)
    codes = FE.collect_codes(FE.categorical_codes(labelled))
    return FE.structured_features(labelled, codes, cfg)


def feature_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full model input per ticket: structured features then both tf-idf blocks."""
    labelled, _, cfg = labelled_history(spark, source_dir, tables=FEATURE_TABLES)
    return FE.feature_vectors(labelled, FE.fit_features(labelled, cfg), cfg)


def standard_scale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and population deviation of each structured feature over all labelled rows."""
    return FE.standard_scale(structured_features(spark, source_dir))


# --- sampling ---


def split_and_fit(labelled: DataFrame, cfg: AuditConfig) -> tuple[DataFrame, FE.FittedFeatures]:
    """The ``labelled`` rows, stored, with their ``split``, and the features fitted for it.

    Codes and vocabularies are fitted on all labelled rows; the moments that
    standardise the structured features on the training rows only.
    """
    run = new_run_dir(labelled.sparkSession, "split")
    return split_stored(X.stored(with_split_hash(labelled, cfg), f"{run}/labelled"), cfg)


def with_split_hash(labelled: DataFrame, cfg: AuditConfig) -> DataFrame:
    """``labelled`` with ``split_hash``, so that no pass over the stored rows needs all their columns for it."""
    return labelled.withColumn("split_hash", SA.split_hash(labelled, cfg))


def split_stored(labelled: DataFrame, cfg: AuditConfig) -> tuple[DataFrame, FE.FittedFeatures]:
    """:func:`split_and_fit` for rows that are stored with their split hash already."""
    split = SA.stratified_split(labelled, cfg, hashed="split_hash")
    return split, with_training_moments(split, FE.fit_features(labelled, cfg), cfg)


def with_training_moments(split: DataFrame, fitted: FE.FittedFeatures, cfg: AuditConfig) -> FE.FittedFeatures:
    train = FE.structured_features(split.where(F.col("split") == "train"), fitted.codes, cfg)
    return replace(fitted, moments=FE.collect_moments(FE.standard_scale(train)))


def training_split(spark: SparkSession, source_dir: str) -> tuple[DataFrame, FE.FittedFeatures, AuditConfig]:
    """Labelled history with its ``split`` column and the features fitted for it."""
    labelled, _, cfg = labelled_history(spark, source_dir, tables=FEATURE_TABLES)
    return *split_and_fit(labelled, cfg), cfg


def stratified_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seeded, exact 80/20 split per label class, independent of partitioning."""
    labelled, _, cfg = labelled_history(spark, source_dir)
    shared_dir(spark)
    # Ranks within the cut need the same rows in each pass, and no pass labels them again.
    narrow = labelled.select("Ticket_ID", "mismatch_label", SA.split_hash(labelled, cfg).alias("_hash"))
    return SA.stratified_split(narrow.checkpoint(eager=True), cfg, hashed="_hash")


def class_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class counts, positive-class weight and the size of each class after oversampling."""
    return SA.class_balance(_labelled(spark, source_dir))


def _minority_train(spark: SparkSession, source_dir: str) -> tuple[DataFrame, FE.FittedFeatures, AuditConfig]:
    split, fitted, cfg = training_split(spark, source_dir)
    train = split.where(F.col("split") == "train")
    return train, fitted, cfg


def minority_neighbors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest minority neighbours of each minority training row, in scaled space."""
    train, fitted, cfg = _minority_train(spark, source_dir)
    sizes = {r["mismatch_label"]: r["n"] for r in train.groupBy("mismatch_label").count().withColumnRenamed(
        "count", "n").collect()}
    minority = min(sizes, key=lambda g: (sizes[g], g)) if sizes else 1
    scaled = FE.scaled_structured(fitted.codes, fitted.moments, cfg)
    vectors = SA.minority_vectors(train, scaled, minority=minority)
    return SA.minority_neighbours(vectors, cfg.neighbours)


def smote_oversample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training rows plus synthetic minority rows that bring the classes to parity."""
    train, fitted, cfg = _minority_train(spark, source_dir)
    scaled = FE.scaled_structured(fitted.codes, fitted.moments, cfg)
    rows = FE.with_feature_array(train, scaled, fitted.vocabulary)
    synthetic = SA.smote(rows, "features", scaled, cfg)
    real = rows.select("mismatch_label", "features", F.lit(False).alias("synthetic"))
    return real.unionByName(synthetic)


# --- model, store and whole runs ---

CLASSIFIER_METRICS = ("accuracy", "macro_f1", "recall_consistent", "recall_mismatch")


def _store_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """A fixed folder per source and output, the same for every application."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{durable_dir(spark)}/triagelens/{name}/{key}"


def labelled_ticket_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the labelled table to columnar storage in place of any earlier one, and read it back."""
    root = _store_path(spark, source_dir, "labelled_tickets")
    VS.publish(spark, root, VS.write_version(root, lambda folder: X.write_table(_labelled(spark, source_dir), folder)))
    return X.read_table_copy(spark, VS.current_version(spark, root))


def model_root(spark: SparkSession, tables: list[DataFrame], *settings: object) -> str:
    """The folder for versions of the model that these tables' files and settings lead to.

    Files count by name, size and time of change, so changed data gets a new model.
    """
    stamps = ("file_path", "file_size", "file_modification_time")
    files = [
        sorted(map(tuple, t.select(*[F.col(f"_metadata.{s}").cast("string") for s in stamps]).distinct().collect()))
        for t in tables
    ]
    key = hashlib.sha1(repr((__version__, files, *settings)).encode()).hexdigest()[:16]
    return f"{durable_dir(spark)}/triagelens/trained_models/{key}"


def saved_or_trained(spark: SparkSession, root: str, train: Callable[[], M.TrainedModel]) -> M.TrainedModel:
    """The model published in ``root``, else a newly trained one, which is then published."""
    folder = VS.current_version(spark, root)
    if folder:
        return M.load(spark, folder)
    model = train()
    VS.publish(spark, root, VS.write_version(root, lambda folder: M.save(spark, model, folder)))
    return model


def audit_model_root(
    spark: SparkSession,
    source_dir: str,
    cfg: AuditConfig,
    label: str = "mismatch_label",
    params: BoostingParams | None = None,
) -> str:
    return model_root(spark, [read_history(spark, source_dir)], label, params, cfg)


def trained_audit(
    spark: SparkSession, source_dir: str, label: str = "mismatch_label", params: BoostingParams | None = None
) -> tuple[DataFrame, M.TrainedModel, AuditConfig]:
    """The stored split and the model trained on its training rows.

    The model is fitted once per history and settings: its full state is saved
    in the durable folder, and later jobs, also of later applications, load it.
    """
    split, fitted, cfg = training_split(spark, source_dir)
    return split, fitted_model(spark, source_dir, split, fitted, cfg, label, params), cfg


def fitted_model(
    spark: SparkSession,
    source_dir: str,
    split: DataFrame,
    fitted: FE.FittedFeatures,
    cfg: AuditConfig,
    label: str = "mismatch_label",
    params: BoostingParams | None = None,
) -> M.TrainedModel:
    """The model saved for this history and these settings, else one trained on the ``split``."""
    root = audit_model_root(spark, source_dir, cfg, label, params)
    return saved_or_trained(spark, root, lambda: M.train(split, fitted, cfg, label=label, params=params))


def audit_model(spark: SparkSession, source_dir: str) -> tuple[M.TrainedModel, AuditConfig]:
    """The saved model alone; history is labelled and split only if there is none yet."""
    cfg = load_config(spark, source_dir, tables=FEATURE_TABLES)
    folder = VS.current_version(spark, audit_model_root(spark, source_dir, cfg))
    return (M.load(spark, folder) if folder else trained_audit(spark, source_dir)[1]), cfg


def train_mismatch_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on the training split, save the fitted state, report holdout metrics."""
    split, model, cfg = trained_audit(spark, source_dir)
    sizes = {r["split"]: r["n"] for r in split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    scored = M.score(split.where(F.col("split") == "holdout"), model, cfg)
    return E.classifier_metrics(scored).select(
        F.lit(sizes.get("train", 0)).cast("bigint").alias("train_rows"),
        F.lit(sizes.get("holdout", 0)).cast("bigint").alias("holdout_rows"),
        *CLASSIFIER_METRICS,
    )


def score_with_saved(spark: SparkSession, model_dir: str, source_dir: str) -> DataFrame:
    """Score labelled history with a model loaded from ``model_dir`` alone."""
    model = M.load(spark, model_dir)
    labelled, _, cfg = labelled_history(spark, source_dir, tables=FEATURE_TABLES)
    return M.score(labelled, model, cfg)


def model_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every labelled row from the trained state and from its saved copy."""
    split, model, cfg = trained_audit(spark, source_dir)
    folder = new_run_dir(spark, "model")
    M.save(spark, model, folder)
    labelled = split.drop("split").withColumn("_row", F.monotonically_increasing_id())
    shared_dir(spark)
    labelled = labelled.checkpoint(eager=True)
    before = M.score(labelled, model, cfg).select("_row", "Ticket_ID", "pred_confidence", "pred_mismatch")
    after = M.score(labelled, M.load(spark, folder), cfg).select(
        "_row",
        F.col("pred_confidence").alias("reloaded_confidence"),
        F.col("pred_mismatch").alias("reloaded_mismatch"),
    )
    return before.join(after, "_row").select(
        "Ticket_ID", "pred_confidence", "reloaded_confidence", "pred_mismatch", "reloaded_mismatch"
    )


def full_audit_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label, store, train, score the holdout, explain flagged rows and save metrics."""
    run = new_run_dir(spark, "audit")
    labelled, _, cfg = labelled_history(spark, source_dir, tables=FEATURE_TABLES)
    # The labelled table serves the reports and the training alike, so history is labelled once.
    stored = X.stored(with_split_hash(labelled, cfg), f"{run}/labelled")
    split, fitted = split_stored(stored, cfg)
    model = fitted_model(spark, source_dir, split, fitted, cfg)
    M.save(spark, model, f"{run}/model")
    scored = M.score(split.where(F.col("split") == "holdout"), model, cfg)
    X.write_table(scored, f"{run}/holdout_predictions")
    scored = X.read_table_copy(spark, f"{run}/holdout_predictions")
    first = V.first_dossiers(V.dossiers(scored, cfg), 100)
    V.write_dossiers_json(first, f"{run}/dossiers")
    metrics = E.classifier_metrics(scored)
    agreement = R.signal_agreement(stored).select("signal_agreement_pairwise")
    document = metrics.unionByName(agreement, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in (*CLASSIFIER_METRICS, "signal_agreement_pairwise")]
    )
    X.save_metrics(document, f"{run}/output")
    written = spark.read.schema(V.DOSSIER_SCHEMA).json(f"{run}/dossiers").count()
    counts = {
        "tickets": stored.count(),
        "holdout_rows": scored.count(),
        "dossiers_written": written,
    }
    saved = X.load_metrics(spark, f"{run}/output", f"{run}/model")
    return saved.select(
        F.lit(counts["tickets"]).cast("bigint").alias("tickets"),
        F.lit(counts["holdout_rows"]).cast("bigint").alias("holdout_rows"),
        "signal_agreement_pairwise",
        F.lit(counts["dossiers_written"]).cast("bigint").alias("dossiers_written"),
        *CLASSIFIER_METRICS,
    )


def ablation_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retrain the smaller model once per labelling variant; holdout metrics per variant."""
    run = new_run_dir(spark, "ablation")
    labelled, _, cfg = labelled_history(spark, source_dir, tables=FEATURE_TABLES)
    # Rows are stored once, with each variant's label and the hash that its split goes by.
    own, marked = labelled.columns, labelled
    for variant in L.ABLATION_VARIANTS:
        relabelled = marked.withColumn("mismatch_label", L.variant_label(variant))
        content = [c for c in own if not c.startswith("matched_")]
        marked = relabelled.withColumns(
            {f"{variant}_label": F.col("mismatch_label"), f"{variant}_hash": SA.split_hash(relabelled, cfg, content)}
        )
    stored = X.stored(marked.drop("mismatch_label"), f"{run}/labelled")
    fitted = FE.fit_features(stored, cfg)
    splits, fits, frames = {}, {}, {}
    for variant in L.ABLATION_VARIANTS:
        renamed = {"mismatch_label": F.col(f"{variant}_label"), "_hash": F.col(f"{variant}_hash")}
        rows = stored.withColumns(renamed).select(*own, "_hash")
        splits[variant] = SA.stratified_split(rows, cfg, hashed="_hash")
        fits[variant] = with_training_moments(splits[variant], fitted, cfg)
        frames[variant] = M.training_frame(splits[variant], fits[variant], cfg, params=ABLATION_MODEL)
    tables = []
    for variant, trees in B.fit_each(frames, ABLATION_MODEL).items():
        holdout = splits[variant].where(F.col("split") == "holdout")
        scored = M.score(holdout, M.TrainedModel(fits[variant], trees), cfg)
        tables.append(E.classifier_metrics(scored).select(F.lit(variant).alias("variant"), *CLASSIFIER_METRICS))
    table = tables[0].unionByName(tables[1]).unionByName(tables[2])
    X.save_ablation_table(table, run)
    return X.read_csv(spark, f"{run}/ablation_table.csv", X.ABLATION_SCHEMA)


# --- uploads ---

STORE_COLUMNS = (
    "Ticket_ID", "upload_id", "line_no", "Priority_Level", "Issue_Category", "Resolution_Time_Hours", "text_sev",
    "rt_sev", "inferred_severity", "assigned_severity", "severity_delta", "mismatch_label",
)


def conformed_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted upload lines, typed; the conformed lines and the quarantine are written out."""
    conformed = U.conform(read_table(spark, source_dir, "ticket_uploads"))
    run = new_run_dir(spark, "uploads")
    X.write_table(conformed, f"{run}/conformed_all")
    conformed = X.read_table_copy(spark, f"{run}/conformed_all")
    X.write_table(U.quarantine(conformed), f"{run}/quarantine")
    X.write_table(U.accepted(conformed), f"{run}/tickets")
    return X.read_table_copy(spark, f"{run}/tickets")


def upload_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uploaded lines converted to the ticket schema; failing lines go to quarantine."""
    return conformed_uploads(spark, source_dir)


def scan_ticket_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Tickets from a folder of headed CSV files, typed; failing records go to quarantine.

    ``upload_id`` comes from each file's name, such as ``12.csv``.
    """
    run = new_run_dir(spark, "csv_scan")
    X.write_table(U.read_ticket_csv(spark, folder), f"{run}/records")
    records = X.read_table_copy(spark, f"{run}/records")
    X.write_table(records.where("reject_reason is not null"), f"{run}/quarantine")
    return U.accepted(records)


def labelled_uploads(spark: SparkSession, source_dir: str) -> tuple[DataFrame, AuditConfig]:
    """Accepted upload lines labelled batch by batch, each with its own category medians."""
    cfg = load_config(spark, source_dir, tables=FEATURE_TABLES)
    tickets = conformed_uploads(spark, source_dir)
    return L.pseudo_labels(tickets, cfg, batch_cols=("upload_id",)), cfg


def batch_score_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every accepted upload line with the saved model and explain flagged lines."""
    model, _ = audit_model(spark, source_dir)
    labelled, cfg = labelled_uploads(spark, source_dir)
    scored = M.score(labelled, model, cfg)
    run = new_run_dir(spark, "batch_scores")
    X.write_table(scored, f"{run}/scored")
    scored = X.read_table_copy(spark, f"{run}/scored")
    export = scored.select("upload_id", "line_no", *E.EXPORT_COLUMNS)
    export.write.mode("overwrite").partitionBy("upload_id").options(**X.CSV_OPTIONS).csv(f"{run}/predictions")
    V.write_dossiers_json(V.dossiers(scored.where(F.col("pred_mismatch") == 1), cfg), f"{run}/dossiers")
    X.write_table(E.prediction_summary(scored, by=("upload_id",)), f"{run}/summary")
    return export


def labelled_ticket_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the labelled uploads into the store of each ticket's latest version."""
    labelled, _ = labelled_uploads(spark, source_dir)
    batch = labelled.select(*STORE_COLUMNS, "uploaded_at")
    root = _store_path(spark, source_dir, "ticket_store")
    current = VS.current_version(spark, root)
    merged = U.merge_into_store(current and X.read_table_copy(spark, current), batch)
    VS.publish(spark, root, VS.write_version(root, lambda folder: X.write_table(merged, folder)))
    return X.read_table_copy(spark, VS.current_version(spark, root)).select(*STORE_COLUMNS)


def ticket_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every uploaded version of each ticket, when it was valid, and whether it flipped the verdict."""
    return U.version_history(labelled_uploads(spark, source_dir)[0])


# --- the submission stream ---

ARRIVAL_COLUMNS = tuple(f.name for f in ARRIVAL_SCHEMA.fields)
SCORED_ARRIVAL_COLUMNS = (
    "submission_id", "Ticket_ID", "text_sev", "rt_sev", "inferred_severity", "assigned_severity", "severity_delta",
    "mismatch_label", "pred_mismatch", "pred_confidence", "pred_label", "mismatch_type",
)


def arrivals_path(source_dir: str) -> str:
    """A glob the file stream source accepts for the arrivals table (a file or a folder of files)."""
    return f"{source_dir.rstrip('/')}/ticket_arrivals.parquet*"


def history_baselines(spark: SparkSession, source_dir: str, cfg: AuditConfig) -> DataFrame:
    """Category medians of history, fixed before a stream starts."""
    medians, _ = bounded_broadcast(L.category_median_hours(read_history(spark, source_dir)), cfg.max_broadcast_rows)
    return medians.select("Issue_Category", medians["median_hours"].alias("baseline_hours"))


def _first_received(spark: SparkSession, source_dir: str) -> DataFrame:
    root = _store_path(spark, source_dir, "first_received")
    return ST.keep_first_received(spark, arrivals_path(source_dir), root)


def _labelled_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stream's first-received submissions, labelled with the medians of history."""
    cfg = load_config(spark, source_dir, tables=LABEL_TABLES)
    return L.pseudo_labels(_first_received(spark, source_dir), cfg, history_baselines(spark, source_dir, cfg))


def arrival_dedup_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first-received submission of every ticket, kept by the stream."""
    return _first_received(spark, source_dir).select(*ARRIVAL_COLUMNS)


def arrival_hourly_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly submissions and flags of the de-duplicated stream, by hour of submission."""
    return ST.hourly_counts(_labelled_arrivals(spark, source_dir))


def hourly_agent_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Submissions and flags per agent and hour of submission, to plan who reviews triage when."""
    counts = ST.hourly_counts(_labelled_arrivals(spark, source_dir), by=("Assigned_Agent",))
    return counts.select("Assigned_Agent", "window_start", "submissions", "flagged")


def agent_fatigue_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether triage gets worse as an agent's day fills up: flags by tickets received before on that day."""
    labelled = _labelled_arrivals(spark, source_dir)
    needed = labelled.select("Assigned_Agent", "received_at", "submission_id", "mismatch_label")
    return R.agent_fatigue_curve(needed.checkpoint(eager=True))


def score_ticket_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every submission labelled with saved medians and scored with the saved model.

    Another model starts a stream of its own, so all rows are scored by one model.
    """
    model, cfg = audit_model(spark, source_dir)
    root = f"{_store_path(spark, source_dir, 'scored_arrivals')}/{audit_model_root(spark, source_dir, cfg).rpartition('/')[2]}"
    ST.score_arrivals(
        spark, arrivals_path(source_dir), root, history_baselines(spark, source_dir, cfg), model, cfg
    )
    return X.read_table_copy(spark, f"{root}/scored").select(*SCORED_ARRIVAL_COLUMNS)
