"""Named jobs: each reads the tables it needs from ``base_dir`` and returns a DataFrame.

Every job is a plain function of (spark, base_dir), so it can be scheduled
by any runner.  The jobs compose the operators; they add no logic of their
own beyond choosing inputs and parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rfmlab.operators import (
    baskets,
    cleaning,
    dbscan,
    features,
    gmm,
    history,
    kmeans,
    label_runs,
    metrics,
    neighbors,
    pca,
    profiling,
    revenue,
    rfm,
    segments,
    ward,
)
from rfmlab.plans import base
from rfmlab.session import materialize, scratch_path
from rfmlab.sources import read_invoice_lines, read_table
from rfmlab.sources.csv_io import csv_scan, csv_sink
from rfmlab.sources.tables import INVOICE_COLUMNS


def clean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return base.clean_lines(spark, base_dir)


def cleaning_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_invoice_lines(spark, base_dir))


def cleaning_audit_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.cleaning_audit_by_month(read_invoice_lines(spark, base_dir))


def snapshot_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return rfm.snapshot_date(base.clean_lines(spark, base_dir))


def customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return base.customer_rfm(spark, base_dir)


def monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.monthly_revenue(base.clean_lines(spark, base_dir))


def top_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.top_countries(base.clean_lines(spark, base_dir), 10)


def approx_customers_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.approx_customers_per_month(base.clean_lines(spark, base_dir))


def scaled_rfm_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return base.scaled_features(spark, base_dir)


def approx_scaled_rfm_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return base.scaled_features(spark, base_dir, exact=False)


def scaler_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.robust_scaler_fit(base.logged_rfm(spark, base_dir))


def minmax_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.minmax_normalize(base.customer_rfm(spark, base_dir))


def sample_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return features.sample_rows(base.scaled_features(spark, base_dir), 500, 42)


# Profiling of the raw export ------------------------------------------------

TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "country")
NUMERIC_COLUMNS = ("quantity", "unit_price", "customer_id")
ORDER_COLUMNS = (
    "invoice_date",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "unit_price",
    "customer_id",
    "country",
)


def table_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ("invoice_lines", "till_events", "line_feed", "cluster_labels")
    return profiling.table_overview({n: read_table(spark, base_dir, n) for n in names})


def profile_raw_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.profile_columns(read_invoice_lines(spark, base_dir), NUMERIC_COLUMNS)


def describe_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_numeric(base.customer_rfm(spark, base_dir), features.FEATURES)


def describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_categorical(read_invoice_lines(spark, base_dir), TEXT_COLUMNS)


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.value_counts(read_invoice_lines(spark, base_dir), TEXT_COLUMNS)


def raw_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.histogram(read_invoice_lines(spark, base_dir), NUMERIC_COLUMNS, 30)


def log_rfm_histograms(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.histogram(base.logged_rfm(spark, base_dir), features.FEATURES, 50, name_col="feature")


def boxplot_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.boxplot_stats(read_invoice_lines(spark, base_dir), ("quantity", "unit_price"))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.preview_rows(read_invoice_lines(spark, base_dir), ORDER_COLUMNS, 5)


def duplicate_line_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.duplicate_rows(read_invoice_lines(spark, base_dir))


def approx_rfm_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    params = features.robust_scaler_fit(base.customer_rfm(spark, base_dir), exact=False)
    return params.select("feature", F.col("q1").alias("p25"), F.col("median").alias("p50"), F.col("q3").alias("p75"))


# Scores of the published labellings -----------------------------------------


def _labelled_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct published labels joined to the scaled feature space.

    Written once as a table: every metric reads it, and the scaled features
    behind it cost a full pass over the export.
    """
    return materialize(
        base.distinct_labels(spark, base_dir).join(base.scaled_features(spark, base_dir), "customer_id"), "labelled"
    )


def inertia(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.inertia(_labelled_points(spark, base_dir))


def silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.silhouette(_labelled_points(spark, base_dir))


def silhouette_sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.silhouette_sampled(_labelled_points(spark, base_dir), sample_size=10000, seed=42)


def davies_bouldin(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.davies_bouldin(_labelled_points(spark, base_dir))


def calinski_harabasz(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.calinski_harabasz(_labelled_points(spark, base_dir))


def noise_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.noise_summary(_labelled_points(spark, base_dir))


def compare_algorithms(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The comparison table, also written as one CSV file with a header."""
    comparison = materialize(metrics.compare_algorithms(_labelled_points(spark, base_dir)), "comparison")
    comparison = comparison.orderBy(F.desc("silhouette"), "algorithm")
    csv_sink(comparison, out_path or scratch_path(spark, "algorithm-comparison"), single_file=True)
    return comparison


def cluster_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    labels = base.distinct_labels(spark, base_dir)
    in_rfm = labels.join(base.customer_rfm(spark, base_dir).select("customer_id"), "customer_id", "left_semi")
    return segments.cluster_sizes(in_rfm)


def label_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.label_crosstab(base.distinct_labels(spark, base_dir))


# Segments of the published K-Means labelling --------------------------------

KMEANS = "K-Means"


def _kmeans_rfm(spark: SparkSession, base_dir: str, customers: DataFrame | None = None) -> DataFrame:
    """Customers with a K-Means label; their RFM as ``customers`` spares a second aggregation of the export."""
    labels = base.distinct_labels(spark, base_dir, KMEANS).select("customer_id", "cluster")
    return labels.join(base.customer_rfm(spark, base_dir) if customers is None else customers, "customer_id")


def _profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.cluster_profile(_kmeans_rfm(spark, base_dir))


def cluster_profile(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Profile of the published K-Means segments, also written as one CSV file."""
    profile = materialize(_profile(spark, base_dir), "profile").orderBy(F.desc("monetary"), "cluster")
    csv_sink(profile, out_path or scratch_path(spark, "cluster-profile"), single_file=True)
    return profile


def cluster_profile_all_algorithms(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = base.distinct_labels(spark, base_dir).join(base.customer_rfm(spark, base_dir), "customer_id")
    return segments.cluster_profile(labelled, part=["algorithm"])


def _segment_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    labels, customers = base.distinct_labels(spark, base_dir, KMEANS), base.customer_rfm(spark, base_dir)
    return segments.segment_customers(customers, labels, segments.cluster_profile(_kmeans_rfm(spark, base_dir, customers)))


def segment_customers(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Labelled customers, also written as CSV with a header."""
    labelled = materialize(_segment_customers(spark, base_dir), "segment-customers")
    csv_sink(labelled, out_path or scratch_path(spark, "segment-customers"))
    return labelled


def snake_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    labelled = materialize(_kmeans_rfm(spark, base_dir), "labelled-rfm")
    return segments.snake_profile(labelled, segments.cluster_profile(labelled))


def profile_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.profile_matrix(_profile(spark, base_dir))


def _customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _segment_customers(spark, base_dir).select("customer_id", "segment")


def segment_revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.revenue_by_month_and_segment(base.clean_lines(spark, base_dir), _customer_segments(spark, base_dir))


def segment_country_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue.customers_by_segment_and_country(base.clean_lines(spark, base_dir), _customer_segments(spark, base_dir))


def assign_to_nearest_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    points = base.scaled_features(spark, base_dir)
    train = base.distinct_labels(spark, base_dir, KMEANS).join(points, "customer_id")
    return segments.assign_nearest(points, segments.centroids(train))


def segment_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    old = base.distinct_labels(spark, base_dir, KMEANS).select("customer_id", F.col("cluster").alias("old_cluster"))
    new = assign_to_nearest_segment(spark, base_dir).select("customer_id", F.col("cluster").alias("new_cluster"))
    return (
        old.join(new, "customer_id")
        .where(F.col("old_cluster") != F.col("new_cluster"))
        .join(base.customer_rfm(spark, base_dir), "customer_id")
        .select("customer_id", "old_cluster", "new_cluster", "recency", "frequency", "monetary")
    )


# Customers and labellings over time ---------------------------------------------


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.cohort_retention(base.clean_lines(spark, base_dir))


def customer_rfm_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.rfm_history(base.clean_lines(spark, base_dir))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    return baskets.products_bought_together(base.clean_lines(spark, base_dir))


def segment_followup_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each published cluster bought at the tills after it was labelled; redelivered events count once."""
    events = read_table(spark, base_dir, "till_events")
    first = events.groupBy("event_id").agg(F.min_by(F.struct(*INVOICE_COLUMNS), "received_at").alias("e")).select("e.*")
    return label_runs.followup_sales(read_table(spark, base_dir, "cluster_labels"), cleaning.clean_transactions(first))


def segment_transition_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between the K-Means segments of successive runs; where both label tables hold a customer's run, the current one counts."""
    current, earlier = (
        read_table(spark, base_dir, name).where(F.col("algorithm") == KMEANS).select("customer_id", "assigned_at", "cluster").distinct()
        for name in ("cluster_labels", "label_history")
    )
    labels = current.unionByName(earlier.join(current, ["customer_id", "assigned_at"], "left_anti"))
    return label_runs.segment_transitions(labels, base.clean_lines(spark, base_dir))


# Model fits in the scaled feature space -------------------------------------

SWEEP_KS = tuple(range(2, 9))


def kmeans_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    points = base.fitted_features(spark, base_dir)
    model = kmeans.fit_kmeans(points, [3], n_init=10, seed=42, max_iter=300)[3]
    return kmeans.assign(points, model)


def kmeans_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    points = base.fitted_features(spark, base_dir)
    model = kmeans.fit_kmeans(points, [3], n_init=10, seed=42, max_iter=300)[3]
    return kmeans.centres_table(points, kmeans.assign(points, model)).select(
        F.col("cluster").cast("int"), "recency", "frequency", "monetary", "customers"
    )


def kmeans_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inertia and silhouette for each k; beyond 10,000 customers the silhouette is that of a sample."""
    points = base.fitted_features(spark, base_dir)
    models = kmeans.fit_kmeans(points, SWEEP_KS, n_init=10, seed=42, max_iter=300)
    labelled = None
    for k in SWEEP_KS:
        lab = kmeans.assign(points, models[k]).withColumn("algorithm", F.lit(str(k)))
        labelled = lab if labelled is None else labelled.unionByName(lab)
    sil = metrics.silhouette_sampled(materialize(labelled.join(points, "customer_id"), "sweep"))
    fits = spark.createDataFrame([(str(k), k, float(models[k].inertia)) for k in SWEEP_KS], "algorithm STRING, k INT, inertia DOUBLE")
    return fits.join(sil, "algorithm", "left").select("k", "inertia", "silhouette").orderBy("k")


def _gmm3(spark: SparkSession, base_dir: str):
    points = base.fitted_features(spark, base_dir)
    return points, gmm.fit_gmm(points, [3], n_init=5, seed=42)[3]


def gmm_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    points, model = _gmm3(spark, base_dir)
    return gmm.predict(points, model)


def gmm_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    points, model = _gmm3(spark, base_dir)
    return gmm.predict(points, model).agg(F.avg("max_probability").alias("mean_max_probability"))


def gmm_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    points = base.fitted_features(spark, base_dir)
    return gmm.sweep_table(spark, gmm.fit_gmm(points, SWEEP_KS, n_init=5, seed=42))


def pca_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    points = base.scaled_features(spark, base_dir)
    return pca.project(points, pca.fit_pca(points))


def pca_explained_variance(spark: SparkSession, base_dir: str) -> DataFrame:
    return pca.explained_variance(spark, pca.fit_pca(base.scaled_features(spark, base_dir)))


def labelled_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    proj = pca_projection(spark, base_dir)
    return base.distinct_labels(spark, base_dir).join(proj, "customer_id").select(
        "algorithm", "customer_id", "cluster", (F.col("cluster") == -1).alias("is_noise"), "pc1", "pc2"
    )


# Density and neighbourhoods ---------------------------------------------------

DBSCAN_EPS = 0.3
DBSCAN_MIN_SAMPLES = 10


def neighbour_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return neighbors.neighbour_counts(base.fitted_features(spark, base_dir), DBSCAN_EPS, DBSCAN_MIN_SAMPLES)


def k_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    points = base.fitted_features(spark, base_dir)
    kd = neighbors.k_distance(points, DBSCAN_MIN_SAMPLES, checkpoint=base.reliable_checkpoint(spark))
    return kd.orderBy("k_distance", "customer_id")


def dbscan_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    points = base.fitted_features(spark, base_dir)
    return dbscan.dbscan(points, DBSCAN_EPS, DBSCAN_MIN_SAMPLES, checkpoint=base.reliable_checkpoint(spark))


def dbscan_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    points = base.fitted_features(spark, base_dir)
    return dbscan.sweep(points, (0.2, 0.3, 0.4, 0.5), DBSCAN_MIN_SAMPLES, checkpoint=base.reliable_checkpoint(spark))


def dbscan_noise_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers labelled as noise with their RFM values, for which the export is aggregated once."""
    customers = materialize(base.customer_rfm(spark, base_dir), "rfm")
    points = materialize(features.robust_scale(features.log_transform(customers)), "features")
    labelled = dbscan.dbscan(points, DBSCAN_EPS, DBSCAN_MIN_SAMPLES, checkpoint=base.reliable_checkpoint(spark))
    return labelled.where(F.col("cluster") == -1).select("customer_id").join(customers, "customer_id")


# Ward tree -------------------------------------------------------------------


def _ward(spark: SparkSession, base_dir: str):
    points = base.fitted_features(spark, base_dir)
    ckpt = base.reliable_checkpoint(spark)
    log, members = ward.merge_log(points, checkpoint=ckpt)
    return ckpt(log), members, ckpt


def ward_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    log, members, ckpt = _ward(spark, base_dir)
    return ward.cut(log, members, 3, checkpoint=ckpt)


def ward_merge_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    log, _, _ = _ward(spark, base_dir)
    return ward.top_merges(log, 29)


# Partner feed --------------------------------------------------------------------


def ingest_invoice_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    from rfmlab.sources import feed, read_line_feed

    out = scratch_path(spark, "feed-ingest")
    typed, _ = feed.ingest(read_line_feed(spark, base_dir), f"{out}/typed", f"{out}/quarantine")
    return typed


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    from rfmlab.sources import feed, read_line_feed

    return feed.quarantine(feed.parse_lines(read_line_feed(spark, base_dir)))


def incremental_feed_load(spark: SparkSession, base_dir: str, n_runs: int = 4) -> DataFrame:
    """Load the feed in delivery order over ``n_runs`` runs, each taking only new files."""
    from rfmlab.sources import read_line_feed
    from rfmlab.streaming import feed_loader

    lines = read_line_feed(spark, base_dir)
    state = scratch_path(spark, "feed-load")
    day = F.regexp_extract("file_name", r"inbound/([^/]+)/", 1)
    for upper in feed_loader.delivery_batches(lines, n_runs):
        feed_loader.load_new_files(spark, lines.where(day <= upper), state)
    return feed_loader.committed(spark, state, "typed", feed_loader.TYPED_DDL)


def combined_customer_rfm(spark: SparkSession, base_dir: str) -> DataFrame:
    from rfmlab.sources import feed, read_line_feed

    feed_rows = feed.typed_rows(feed.parse_lines(read_line_feed(spark, base_dir))).select(*INVOICE_COLUMNS)
    lines = read_invoice_lines(spark, base_dir).select(*INVOICE_COLUMNS).unionByName(feed_rows)
    return rfm.customer_rfm(cleaning.clean_transactions(lines))


def upsert_customer_labels(spark: SparkSession, base_dir: str, run_time: str = "2025-03-01 02:00:00") -> DataFrame:
    """Merge a fresh DBSCAN labelling into a published copy of the label table."""
    from rfmlab.operators import labels
    from rfmlab.sources import read_cluster_labels

    from rfmlab.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    fresh = dbscan_clusters(spark, base_dir)
    published = scratch_path(spark, "labels")
    labels.write_table(read_cluster_labels(spark, base_dir), published)
    return labels.merge_in_place(published, fresh, "DBSCAN", F.lit(run_time).cast("timestamp_ntz"))


# Reports written as CSV and the end-to-end run ---------------------------------


def segment_customers_end_to_end(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit, compare and name segments from the raw export; write all reports."""
    from rfmlab.plans.pipeline import PipelineConfig, run_pipeline

    out = run_pipeline(read_invoice_lines(spark, base_dir), scratch_path(spark, "segmentation"), PipelineConfig())
    return out["segment_customers"]


def kmeans_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Named segments of a fresh three-cluster K-Means fit of the export."""
    points = base.fitted_features(spark, base_dir)
    model = kmeans.fit_kmeans(points, [3], n_init=10, seed=42, max_iter=300)[3]
    labelled = kmeans.assign(points, model).join(base.customer_rfm(spark, base_dir), "customer_id")
    return segments.cluster_profile(labelled)


def csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The invoice export written as delimited text and read back with its schema."""
    from rfmlab.sources.tables import INVOICE_SCHEMA

    path = scratch_path(spark, "invoice-csv")
    csv_sink(read_invoice_lines(spark, base_dir), path)
    return csv_scan(spark, path, schema=INVOICE_SCHEMA)


def ward_cut_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster sizes of the Ward tree cut at k = 2..8, to choose k from one tree."""
    log, members, ckpt = _ward(spark, base_dir)
    return ward.cut_sweep(log, members, SWEEP_KS, checkpoint=ckpt)
