"""Clustering runs on the clean panel: features, fits, sweeps and comparisons.

Two feature sets are used: the mean area share at ``D0``-``D4`` clustered
into four groups, and at ``D1``-``D4`` (leaving out abnormally dry) into
three, to see how much the mildest level drives the grouping. A :class:`ModelRun` builds each feature set
once, keeps it materialised, and fits each (variant, k, seed) at most once,
so sweeps over k and seeds share their fits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevpanel.operators import clustering, evaluation, features
from sevpanel.operators.consensus import consensus_clusters
from sevpanel.session import materialize
from sevpanel.spec import DEFAULT_SPEC, PanelSpec

SEEDS = (42, 123, 456, 789, 1000)


@dataclass(frozen=True)
class Variant:
    name: str
    levels: tuple[str, ...]
    k: int

    @property
    def columns(self) -> list[str]:
        return [lv.lower() for lv in self.levels]

    @property
    def z_columns(self) -> list[str]:
        return [f"z_{c}" for c in self.columns]


ALL_LEVELS = Variant("all_levels", ("D0", "D1", "D2", "D3", "D4"), 4)
NO_D0 = Variant("no_d0", ("D1", "D2", "D3", "D4"), 3)
VARIANTS = {v.name: v for v in (ALL_LEVELS, NO_D0)}
ALL_FEATURES = ALL_LEVELS.columns


class ModelRun:
    """Feature sets and fits over one set of non-baseline rows.

    ``key`` is the entity clustered: areas by default, or states.
    """

    def __init__(self, rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC, key: str | None = None):
        self.rows = rows
        self.spec = spec
        self.key = key or spec.entity
        self._features: dict[str, DataFrame] = {}
        self._scaled: dict[str, DataFrame] = {}
        self._scalers: dict[str, features.Scaler] = {}
        self._fits: dict[tuple[str, int, int], clustering.Clustering] = {}

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def features(self, variant: Variant) -> DataFrame:
        """Raw feature matrix: key plus one mean share per level."""
        if variant.name not in self._features:
            fm = features.feature_matrix(self.rows, self.spec, variant.levels, key=self.key)
            self._features[variant.name] = materialize(fm)
        return self._features[variant.name]

    def scaler(self, variant: Variant) -> features.Scaler:
        if variant.name not in self._scalers:
            self._scalers[variant.name] = features.fit_scaler(self.features(variant), variant.columns)
        return self._scalers[variant.name]

    def scaled(self, variant: Variant) -> DataFrame:
        """Key, raw features and standardised features (``z_`` prefix)."""
        if variant.name not in self._scaled:
            fm = self.features(variant)
            z = self.scaler(variant).transform(fm, keep=[self.key, *variant.columns])
            self._scaled[variant.name] = clustering.prepare_points(z, self.key)
        return self._scaled[variant.name]

    def fit(self, variant: Variant, k: int | None = None, seed: int = 42) -> clustering.Clustering:
        k = k or variant.k
        tag = (variant.name, k, seed)
        if tag not in self._fits:
            weights = [self.spec.weight_of[lv] for lv in variant.levels]
            severity = clustering.severity_score(variant.columns, weights)
            self._fits[tag] = clustering.kmeans_cluster(
                self.scaled(variant), self.key, variant.z_columns, k, seed, severity, prepared=True)
        return self._fits[tag]

    def assignment(self, variant: Variant, k: int | None = None, seed: int = 42) -> DataFrame:
        return self.fit(variant, k, seed).assigned

    def silhouette(self, variant: Variant, k: int | None = None, seed: int = 42) -> float:
        return evaluation.silhouette_value(self.assignment(variant, k, seed), variant.z_columns)[0]

    # --- tables -------------------------------------------------------------

    def standardized(self, variant: Variant) -> DataFrame:
        """Key and ``z_d0``..``z_d4``; columns of levels not used are NULL."""
        z = self.scaled(variant)
        cols = [F.col(f"z_{c}") if c in variant.columns else F.lit(None).cast("double").alias(f"z_{c}")
                for c in ALL_FEATURES]
        return z.select(self.key, *cols)

    def clusters(self, variant: Variant, k: int | None = None, seed: int = 42) -> DataFrame:
        return self.assignment(variant, k, seed).select(self.key, "cluster")

    def profiles(self, variant: Variant) -> DataFrame:
        return clustering.cluster_profiles(self.assignment(variant), variant.columns, ALL_FEATURES)

    def centers(self, variant: Variant) -> DataFrame:
        return clustering.cluster_centers(self.assignment(variant), variant.z_columns, ALL_FEATURES)

    def elbow(self, ks=range(2, 11), seed: int = 42) -> DataFrame:
        rows = [(v.name, k, self.fit(v, k, seed).wcss) for v in VARIANTS.values() for k in ks]
        return self.spark.createDataFrame(rows, "variant string, k int, wcss double")

    def silhouette_sweep(self, ks=range(2, 7), seed: int = 42) -> DataFrame:
        rows = [(v.name, k, self.silhouette(v, k, seed)) for v in VARIANTS.values() for k in ks]
        return self.spark.createDataFrame(rows, "variant string, k int, silhouette double")

    def seed_stability(self, seeds=SEEDS) -> DataFrame:
        rows = []
        for v in VARIANTS.values():
            for s in seeds:
                fit = self.fit(v, v.k, s)
                rows.append((v.name, v.k, s, self.silhouette(v, v.k, s), fit.wcss))
        return self.spark.createDataFrame(
            rows, "variant string, k int, seed int, silhouette double, wcss double")

    def seed_assignments(self, seeds=SEEDS) -> DataFrame:
        """Every run's assignment with the run's silhouette."""
        out = None
        for v in VARIANTS.values():
            for s in seeds:
                score = self.silhouette(v, v.k, s)
                part = self.clusters(v, v.k, s).select(
                    F.lit(v.name).alias("variant"), F.lit(s).cast("int").alias("seed"),
                    F.col(self.key), F.col("cluster"), F.lit(score).alias("silhouette"))
                out = part if out is None else out.unionByName(part)
        return out

    def seed_centers(self, seeds=SEEDS) -> DataFrame:
        """Size and standardised centre of every run's clusters, with the run's silhouette."""
        rows = []
        for v in VARIANTS.values():
            for s in seeds:
                fit, score = self.fit(v, v.k, s), self.silhouette(v, v.k, s)
                for cluster, (n, center) in enumerate(zip(fit.sizes, fit.centers)):
                    cells = dict(zip(v.columns, center))
                    rows.append((v.name, s, cluster, n, *(cells.get(c) for c in ALL_FEATURES), score))
        names = [f"c_{c}" for c in ALL_FEATURES]
        table = self.spark.createDataFrame(
            rows, "variant string, seed int, cluster int, n_areas bigint, "
                  + ", ".join(f"{c} double" for c in names) + ", silhouette double")
        return table.withColumns({c: F.round(c, 4) + F.lit(0.0) for c in names})

    def consensus(self, seeds=SEEDS, least: int = 3) -> DataFrame:
        """Groups of entities that at least ``least`` of the seeds' runs put together, for both variants."""
        names, out = [f"c_{s}" for s in seeds], []
        for v in VARIANTS.values():
            severity = clustering.severity_score(v.columns, [self.spec.weight_of[lv] for lv in v.levels])
            runs = self.features(v).select(self.key, severity.alias("severity"))
            for s, name in zip(seeds, names):
                runs = runs.join(self.clusters(v, v.k, s).withColumnRenamed("cluster", name), self.key)
            groups = consensus_clusters(materialize(runs), self.key, names, "severity", least)
            out.append(groups.select(F.lit(v.name).alias("variant"), "*"))
        return out[0].unionByName(out[1])

    def agreement(self, seeds=SEEDS) -> DataFrame:
        runs = self.seed_assignments(seeds)
        ari = evaluation.adjusted_rand_index(runs, ["seed"], self.key, ["variant"])
        return ari.select("variant", F.col("seed_a").cast("int"), F.col("seed_b").cast("int"),
                          "n_areas", "ari")

    def ablation(self, seed: int = 42) -> DataFrame:
        """Both variants side by side per entity, with fit quality and agreement."""
        a = self.fit(ALL_LEVELS, seed=seed)
        b = self.fit(NO_D0, seed=seed)
        sa = self.silhouette(ALL_LEVELS, seed=seed)
        sb = self.silhouette(NO_D0, seed=seed)
        left = a.assigned.select(self.key, F.col("cluster").alias("cluster_all"))
        right = b.assigned.select(self.key, F.col("cluster").alias("cluster_no_d0"))
        both = left.join(right, self.key)
        runs = both.select(self.key, F.lit("all").alias("run"), F.col("cluster_all").alias("cluster")) \
            .unionByName(both.select(self.key, F.lit("no_d0").alias("run"),
                                     F.col("cluster_no_d0").alias("cluster")))
        ari_row = evaluation.adjusted_rand_index(runs, ["run"], self.key).collect()
        ari = ari_row[0]["ari"] if ari_row else None
        return both.select(
            self.key, F.col("cluster_all").cast("int"), F.col("cluster_no_d0").cast("int"),
            F.lit(a.wcss).alias("wcss_all"), F.lit(b.wcss).alias("wcss_no_d0"),
            F.lit(sa).alias("silhouette_all"), F.lit(sb).alias("silhouette_no_d0"),
            F.lit(ari).cast("double").alias("ari"))
