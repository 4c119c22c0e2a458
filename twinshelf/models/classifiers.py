"""The three pair classifiers, weighted for class imbalance because matches are rare.

A learner holds hyperparameters; its ``fit`` returns a classifier, whose ``score`` adds a match probability column.
Training uses Spark ML, except for tree models on large training sets, which are trained on binned rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from operator import attrgetter
from typing import Any, ClassVar

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, exp, expr, lit, when

from twinshelf.functions.similarity import weighted_sum
from twinshelf.kernels.trees import MAX_BINS
from twinshelf.models.binning import binned
from twinshelf.models.boosting import BoostedTrees, fit_boosted_trees
from twinshelf.models.forest import ForestTrees, grow_forest
from twinshelf.operators.frames import local_table
from twinshelf.operators.sampling import SEED, deterministic_uniform
from twinshelf.operators.scaling import Scaler
from twinshelf.session import run_concurrently
from twinshelf.sources.workspace import checkpoint

_IMPORTANCE_SCHEMA = "feature string, feature_no int, importance double, rank_no int"
# Learners with the same values for these settings train on the same binned blocks.
_BINNED_ROW_SETTINGS = (
    "rows_per_task",
    "max_train_rows",
    "max_unbinned_rows",
    "max_bins",
    "seed",
)


def class_weights(train: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute class weights per key and label.

    ``balanced_weight`` gives every class the same total weight; ``boost_weight`` only upweights matches.
    """
    return (
        train.groupBy(*keys, "label")
        .agg(count("*").alias("pairs"))
        .groupBy(*keys)
        .agg(
            expr("collect_list(struct(label, pairs)) AS classes"),
            expr("avg(pairs) AS even_share"),
            expr("sum(if(label = 1, 0, pairs)) AS non_matches"),
        )
        .selectExpr("*", "inline(classes)")
        .withColumn("balanced_weight", expr("even_share / pairs"))
        .withColumn("boost_weight", expr("if(label = 1, non_matches / pairs, 1)"))
        .drop("classes", "even_share", "non_matches")
    )


@dataclass(frozen=True)
class LogisticClassifier:
    """A logistic regression model on standardized features. Scoring uses a native column expression."""

    kind: ClassVar[str] = "logistic"
    scaler: Scaler
    coefficients: dict[str, float]
    intercept: float

    @property
    def features(self) -> list[str]:
        return list(self.coefficients)

    def score(self, df: DataFrame, output: str = "probability") -> DataFrame:
        margin = (
            weighted_sum(
                {f"{name}_z": value for name, value in self.coefficients.items()}
            )
            + self.intercept
        )
        return self.scaler.transform(df, "_z").select(
            *df.columns, (1 / (1 + exp(-margin))).alias(output)
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return each feature's mean, scale and coefficient, plus a row for the intercept."""
        means = self.scaler.means
        scales = self.scaler.scales
        rows = [
            (name, means[name], scales[name], value)
            for name, value in self.coefficients.items()
        ]
        schema = (
            "term string, train_mean double, train_scale double, coefficient double"
        )
        return local_table(
            spark, [*rows, ("intercept", None, None, self.intercept)], schema
        )

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by absolute coefficient, in descending order."""
        return _rank_feature_importances(
            spark, self.features, [abs(value) for value in self.coefficients.values()]
        )

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        return {"kind": self.kind, "features": self.features, **asdict(self)}


@dataclass(frozen=True)
class TreeClassifier:
    """Spark ML tree ensembles on unscaled features. The sub-ensembles in ``parts`` are weighted by tree count."""

    kind: str
    features: list[str]
    parts: list[GBTClassificationModel | RandomForestClassificationModel]
    # The learner's hyperparameters. Given the same data, they reproduce the same trees on any cluster.
    settings: dict[str, Any]

    def score(self, df: DataFrame, output: str = "probability") -> DataFrame:
        scored_df = df.withColumns(
            {"features": _assemble_feature_vector(self.features), output: lit(0.0)}
        )
        for model in self.parts:
            param_map = {
                model.probabilityCol: "_classes",
                model.predictionCol: "",
                model.rawPredictionCol: "",
            }
            votes = (
                col(output) + vector_to_array(col("_classes"))[1] * model.getNumTrees
            )
            scored_df = (
                model.transform(scored_df, param_map)
                .withColumn(output, votes)
                .drop("_classes")
            )
        return scored_df.select(*df.columns, (col(output) / self._trees).alias(output))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by their fraction of the total split gain, in descending order."""
        mean_importances = (
            sum(
                model.featureImportances.toArray() * model.getNumTrees
                for model in self.parts
            )
            / self._trees
        )
        return _rank_feature_importances(
            spark, self.features, mean_importances.tolist()
        )

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        run_concurrently(
            spark,
            [
                partial(model.save, f"{folder}/{index}")
                for index, model in enumerate(self.parts)
            ],
        )
        return {
            "kind": self.kind,
            "features": self.features,
            "parts": len(self.parts),
            "settings": self.settings,
        }

    @property
    def _trees(self) -> int:
        return sum(model.getNumTrees for model in self.parts)


@dataclass(frozen=True)
class BinnedClassifier:
    """A tree ensemble trained on binned rows, with its per-feature split ``gains``."""

    kind: str
    features: list[str]
    model: BoostedTrees | ForestTrees
    gains: list[float]
    settings: dict[str, Any]

    def score(self, df: DataFrame, output: str = "probability") -> DataFrame:
        return self.model.score(df, self.features, output)

    def importances(self, spark: SparkSession) -> DataFrame:
        """Rank features by their fraction of the total split gain, in descending order."""
        return _rank_feature_importances(
            spark, self.features, [gain / (sum(self.gains) or 1) for gain in self.gains]
        )

    def save(self, spark: SparkSession, folder: str) -> dict[str, Any]:
        self.model.table(spark).write.parquet(f"{folder}/trees")
        fitted_params = {"edges": self.model.edges, "gains": self.gains}
        return {
            "kind": self.kind,
            "features": self.features,
            **fitted_params,
            "settings": self.settings,
        }


@dataclass(frozen=True)
class TruncatedBoostedClassifier:
    """A boosted model truncated to its first ``rounds`` trees, equivalent to training for only that many rounds."""

    boosted: TreeClassifier | BinnedClassifier
    rounds: int

    def score(self, df: DataFrame, output: str = "probability") -> DataFrame:
        if isinstance(self.boosted, BinnedClassifier):
            return self.boosted.model.first(self.rounds).score(
                df, self.boosted.features, output
            )
        (model,) = self.boosted.parts
        if self.rounds >= model.getNumTrees:
            return self.boosted.score(df, output)
        scored_df = df.withColumn(
            "features", _assemble_feature_vector(self.boosted.features)
        )
        weights = {
            f"_tree_{index}": weight
            for index, weight in enumerate(model.treeWeights[: self.rounds])
        }
        for name, tree in zip(weights, model.trees):
            scored_df = tree.setPredictionCol(name).transform(scored_df)
        return scored_df.select(
            *df.columns, (1 / (1 + exp(-2 * weighted_sum(weights)))).alias(output)
        )


Classifier = LogisticClassifier | TreeClassifier | BinnedClassifier


@dataclass(frozen=True, kw_only=True)
class TrainingDataParams:
    """Training data settings shared by all learners.

    Spark ML samples per partition, so results for a given seed depend on ``rows_per_task``, but not on the cluster.
    Increase it for large training sets. If ``max_train_rows`` is set, larger training sets are downsampled to about
    that many pairs by hashing ``pair_id``, and class weights are computed on the sample.
    """

    rows_per_task: int = 25_000
    max_train_rows: int | None = None

    def tasks(self, n_rows: int) -> int:
        return math.ceil(n_rows / self.rows_per_task)

    def examples(
        self, train: DataFrame, features: Sequence[str], weight_col: str
    ) -> tuple[DataFrame, float]:
        """Return weighted training rows for Spark ML, and their total weight.

        Rows are repartitioned evenly and sorted by ``pair_id``, so that a seed gives the same model regardless of
        input partitioning or order. They are checkpointed so that recovering from executor loss only needs a re-read.
        """
        if self.max_train_rows is not None:
            train = train.filter(
                deterministic_uniform("pair_id") * train.count() < self.max_train_rows
            )
        class_stats = class_weights(train, []).take(3)
        if not class_stats or any(row.label not in (0, 1) for row in class_stats):
            raise ValueError(
                f"training needs pairs labelled 0 or 1, but found labels {[row.label for row in class_stats]}"
            )
        weights = {row.label: row[weight_col] or 1.0 for row in class_stats}
        weight = when(col("label") == 1, weights.get(1)).otherwise(weights.get(0))
        examples = (
            train.repartition(
                self.tasks(sum(row.pairs for row in class_stats)), "pair_id"
            )
            .sortWithinPartitions("pair_id", "label", *features)
            .select(col("label").cast("double"), weight.alias("weight"), *features)
        )
        return checkpoint(examples), sum(
            row.pairs * weights[row.label] for row in class_stats
        )


@dataclass(frozen=True)
class LogisticLearner(TrainingDataParams):
    """Logistic regression that minimizes half the squared L2 norm plus ``cost`` times the class-balanced log loss."""

    kind: ClassVar[str] = LogisticClassifier.kind
    cost: float = 1.0
    max_iterations: int = 2_000

    def fit(self, train: DataFrame, features: Sequence[str]) -> LogisticClassifier:
        examples, total_weight = self.examples(train, features, "balanced_weight")
        scaler = Scaler.fit(examples, features)
        # Spark averages the loss over the total weight, so the penalty is scaled down by the same amount.
        model = LogisticRegression(
            weightCol="weight",
            regParam=1 / (self.cost * total_weight),
            standardization=False,
            maxIter=self.max_iterations,
            tol=1e-9,
        ).fit(
            scaler.transform(examples).withColumn(
                "features", _assemble_feature_vector(features)
            )
        )
        return LogisticClassifier(
            scaler,
            dict(zip(features, model.coefficients.toArray().tolist())),
            model.intercept,
        )


@dataclass(frozen=True, kw_only=True)
class TreeDataParams(TrainingDataParams):
    """Training data settings for tree learners. With ``n`` tasks, each handles up to ``n * rows_per_task`` rows.

    Every tree level shuffles histograms between all tasks, regardless of partition size. The task count therefore
    scales with the square root of the row count, which keeps shuffle volume proportional to the data.

    Spark ML stores several objects per row and scans them at every level. Above ``max_unbinned_rows``, the same model
    type is trained with the same settings on binned byte blocks instead, where the same seed gives different samples.
    """

    max_unbinned_rows: int = 100_000

    def grows_binned(self, examples: DataFrame, max_bins: int) -> bool:
        return max_bins <= MAX_BINS and examples.count() > self.max_unbinned_rows

    def tasks(self, n_rows: int) -> int:
        return math.ceil(math.sqrt(n_rows / self.rows_per_task))


@dataclass(frozen=True)
class RandomForestLearner(TreeDataParams):
    """A class-balanced random forest. Spark ML supports a maximum depth of 30.

    Spark ML sends all unfinished trees to every task at every level. The trees are independent, so they are
    trained concurrently as smaller sub-ensembles to keep task payloads small. On binned rows, a single task builds
    the subtree of a node with up to ``rows_per_subtree`` rows.
    """

    kind: ClassVar[str] = "forest"
    trees: int = 400
    max_depth: int = 30
    min_leaf_rows: int = 2
    max_bins: int = 256
    trees_per_part: int = 50
    seed: int = SEED
    rows_per_subtree: int = 250_000

    def fit(
        self, train: DataFrame, features: Sequence[str]
    ) -> TreeClassifier | BinnedClassifier:
        examples, _ = self.examples(train, features, "balanced_weight")
        if self.grows_binned(examples, self.max_bins):
            with binned(examples, features, self.max_bins, self.seed) as binned_rows:
                trees, gains = grow_forest(train.sparkSession, binned_rows, self)
            return BinnedClassifier(
                self.kind, list(features), trees, gains.tolist(), asdict(self)
            )
        forests = [
            RandomForestClassifier(
                weightCol="weight",
                numTrees=min(self.trees_per_part, self.trees - tree_offset),
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf_rows,
                featureSubsetStrategy="sqrt",
                maxBins=self.max_bins,
                cacheNodeIds=True,
                seed=self.seed + tree_offset,
            )
            for tree_offset in range(0, self.trees, self.trees_per_part)
        ]
        assembled_df = _prepare_tree_input(examples, features)
        models = run_concurrently(
            train.sparkSession,
            [partial(forest.fit, assembled_df) for forest in forests],
        )
        return TreeClassifier(self.kind, list(features), models, asdict(self))


@dataclass(frozen=True)
class GradientBoostingLearner(TreeDataParams):
    """Gradient-boosted trees with log loss. Matches are upweighted to the same total weight as non-matches."""

    kind: ClassVar[str] = "boosted"
    rounds: int = 500
    max_depth: int = 5
    learning_rate: float = 0.08
    row_share: float = 0.9
    feature_share: float = 0.9
    min_leaf_weight: float = 2.0
    max_bins: int = 256
    seed: int = SEED

    def fit(
        self, train: DataFrame, features: Sequence[str]
    ) -> TreeClassifier | BinnedClassifier:
        examples, total_weight = self.examples(train, features, "boost_weight")
        if self.grows_binned(examples, self.max_bins):
            return _fit_binned_boosting(examples, features, [(self, features)])[0]
        model = GBTClassifier(
            weightCol="weight",
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(self.feature_share),
            minWeightFractionPerNode=min(self.min_leaf_weight / total_weight, 0.49),
            maxBins=self.max_bins,
            seed=self.seed,
        ).fit(_prepare_tree_input(examples, features))
        return TreeClassifier(self.kind, list(features), [model], asdict(self))


Learner = LogisticLearner | RandomForestLearner | GradientBoostingLearner

LEARNERS: dict[str, Learner] = {
    learner.kind: learner
    for learner in (LogisticLearner(), RandomForestLearner(), GradientBoostingLearner())
}


def fit_classifiers(
    train: DataFrame, model_specs: Sequence[tuple[Learner, Sequence[str]]]
) -> list[Classifier]:
    """Fit the learners concurrently, each on its own features.

    If all are gradient boosting learners on the same binned rows, the data is binned once and they share each pass.
    """
    learners = [learner for learner, _ in model_specs]
    if len(learners) > 1 and all(
        isinstance(learner, GradientBoostingLearner) for learner in learners
    ):
        first_learner = learners[0]
        row_settings = set(map(attrgetter(*_BINNED_ROW_SETTINGS), learners))
        if len(row_settings) == 1 and first_learner.grows_binned(
            train, first_learner.max_bins
        ):
            feature_sets_by_size = sorted(
                (feature_set for _, feature_set in model_specs), key=len, reverse=True
            )
            features = list(
                dict.fromkeys(
                    name for feature_set in feature_sets_by_size for name in feature_set
                )
            )
            examples, _ = first_learner.examples(train, features, "boost_weight")
            if first_learner.grows_binned(examples, first_learner.max_bins):
                return _fit_binned_boosting(examples, features, model_specs)
    return run_concurrently(
        train.sparkSession,
        [partial(learner.fit, train, features) for learner, features in model_specs],
    )


def load_classifier(
    spark: SparkSession, folder: str, metadata: dict[str, Any]
) -> Classifier:
    """Load a classifier from its folder and the metadata returned by its ``save`` method."""
    if metadata["kind"] == LogisticLearner.kind:
        return LogisticClassifier(
            Scaler(**metadata["scaler"]),
            metadata["coefficients"],
            metadata["intercept"],
        )
    if "edges" in metadata:
        ensemble_cls = (
            ForestTrees
            if metadata["kind"] == RandomForestLearner.kind
            else BoostedTrees
        )
        trees = ensemble_cls.from_table(
            metadata["edges"], spark.read.parquet(f"{folder}/trees")
        )
        return BinnedClassifier(
            metadata["kind"],
            metadata["features"],
            trees,
            metadata["gains"],
            metadata["settings"],
        )
    model_cls = (
        RandomForestClassificationModel
        if metadata["kind"] == RandomForestLearner.kind
        else GBTClassificationModel
    )
    models = run_concurrently(
        spark,
        [
            partial(model_cls.load, f"{folder}/{index}")
            for index in range(metadata["parts"])
        ],
    )
    return TreeClassifier(
        metadata["kind"], metadata["features"], models, metadata["settings"]
    )


def _fit_binned_boosting(
    examples: DataFrame,
    features: Sequence[str],
    model_specs: Sequence[tuple[GradientBoostingLearner, Sequence[str]]],
) -> list[BinnedClassifier]:
    first_learner, _ = model_specs[0]
    with binned(
        examples, features, first_learner.max_bins, first_learner.seed
    ) as binned_rows:
        fit_results = fit_boosted_trees(
            binned_rows,
            [
                (learner, [features.index(name) for name in feature_set])
                for learner, feature_set in model_specs
            ],
        )
    return [
        BinnedClassifier(
            learner.kind, list(feature_set), trees, gains.tolist(), asdict(learner)
        )
        for (learner, feature_set), (trees, gains) in zip(model_specs, fit_results)
    ]


def _assemble_feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(array(*features).cast("array<double>"))


def _prepare_tree_input(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature vector and set binary label metadata, even if the data contains only one class."""
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return examples.withColumn(
        "features", _assemble_feature_vector(features)
    ).withMetadata("label", label_metadata)


def _rank_feature_importances(
    spark: SparkSession, features: Sequence[str], importances: Sequence[float]
) -> DataFrame:
    ranking = sorted(range(len(features)), key=lambda index: -importances[index])
    rows = [
        (features[index], index + 1, importances[index], rank)
        for rank, index in enumerate(ranking, start=1)
    ]
    return local_table(spark, rows, _IMPORTANCE_SCHEMA)
